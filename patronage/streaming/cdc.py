"""Change-data-capture: decoding change records and applying them to keyed tables.

A change record carries a topic ``server.schema.table``, a JSON key and a
JSON value ``{"op": ..., "after": {...}}``. ``c`` (create), ``u`` (update)
and ``r`` (snapshot read) set each field present in ``after`` (a JSON null
is stored as the empty string); ``d`` deletes the row; other operations
are ignored.

Each micro-batch is reduced to the latest value of every cell (table, row
key, field) it touches, and to each row's latest delete as a marker cell; a
field is live when it is newer than its row's latest delete. Cells are put
together by offset when the tables are published, so the result is the same
whatever the micro-batch boundaries, arrival order within a key or redelivery
of records, and the stream keeps no state. Rows are dealt to buckets by their
key, and a publish rewrites only the buckets that changed since the last one.
Null and malformed messages are skipped and counted per micro-batch.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, fresh_folder, stage_table, storage_root
from ..sources.run_log import RunLog
from ..sources.sinks import overwrite_partitions, overwrite_period, try_read_parquet
from ..sources.tables import read_table, read_table_stream
from .changelog import batch_writer, run_to_end

VALUE_SCHEMA = "struct<op:string, after:map<string,string>, _corrupt_record:string>"
UPSERT_OPS = ("c", "u", "r")
DELETE_OP = "d"


def _parsed_value() -> Column:
    return F.from_json(F.col("value"), VALUE_SCHEMA,
                       {"columnNameOfCorruptRecord": "_corrupt_record"})


def is_valid_message() -> Column:
    """True when ``value`` is present and parses as a JSON object."""
    parsed = _parsed_value()
    return (F.col("value").isNotNull() & parsed.isNotNull()
            & parsed.getField("_corrupt_record").isNull())


def cdc_decode(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Target table, row key, operation and row image of every valid change record.

    ``table_name`` is the third dot-separated part of the topic and
    ``row_key`` the key's field values in their order, joined by ``|``.
    Works on batch and streaming DataFrames alike. ``keep`` names further
    columns of the records to carry along.
    """
    parsed = _parsed_value()
    key_values = F.map_values(F.from_json(F.col("key"), "map<string,string>"))
    cols = [F.get(F.split(F.col("topic"), r"\."), 2).alias("table_name"),
            F.array_join(key_values, "|").alias("row_key"),
            parsed.getField("op").alias("op"),
            parsed.getField("after").alias("after"),
            "kafka_partition", "kafka_offset"]
    return records.where(is_valid_message()).select(*cols, *keep)


# Field name of the marker cell that records a row's latest delete.
DELETE_MARKER = "\u0000deleted"


def change_cells(decoded: DataFrame) -> DataFrame:
    """Decoded changes as cells: one per field set by c/u/r, one delete marker per d.

    A JSON null is stored as the empty string; other operations make no cell.
    """
    fields = F.transform(F.map_entries("after"), lambda entry: F.struct(
        entry["key"].alias("field"), F.coalesce(entry["value"], F.lit("")).alias("value")))
    deleted = F.array(F.struct(F.lit(DELETE_MARKER).alias("field"), F.lit(None).cast("string").alias("value")))
    cells = F.when(F.col("op").isin(*UPSERT_OPS), fields).when(F.col("op") == DELETE_OP, deleted)
    return decoded.select("table_name", "row_key", F.explode(cells).alias("cell"), "kafka_offset").select(
        "table_name", "row_key", "cell.field", "cell.value", "kafka_offset")


def latest_cells(cells: DataFrame) -> DataFrame:
    """Latest value and offset of every cell.

    Taking the value of the highest offset per cell is the same whatever
    the batch boundaries, arrival order or redelivery.
    """
    return cells.groupBy("table_name", "row_key", "field").agg(
        F.max_by("value", "kafka_offset").alias("value"),
        F.max("kafka_offset").alias("kafka_offset"))


def live_fields(cells: DataFrame) -> DataFrame:
    """Current fields: cells newer than their row's latest delete."""
    deleted = cells.where(F.col("field") == DELETE_MARKER).select(
        "table_name", "row_key", F.col("kafka_offset").alias("_deleted_at"))
    kept = cells.where(F.col("field") != DELETE_MARKER).join(
        deleted, ["table_name", "row_key"], "left")
    return kept.where(F.col("_deleted_at").isNull()
                      | (F.col("kafka_offset") > F.col("_deleted_at"))).select(
        "table_name", "row_key", "field", "value")


def _write_changes(changes_path: str):
    """``foreachBatch`` function: the batch's latest cells, and how many messages it had and skipped."""
    def write(batch: DataFrame, batch_id: int) -> None:
        seen = Observation("messages")
        observed = batch.observe(seen, F.count(F.lit(1)).alias("records"),
                                 F.count(F.when(~is_valid_message(), 1)).alias("skipped"))
        batch_writer(changes_path)(latest_cells(change_cells(cdc_decode(observed))), batch_id)
        counts = batch.sparkSession.createDataFrame([(seen.get["records"], seen.get["skipped"])], "records long, skipped long")
        batch_writer(_counts_path(changes_path))(counts, batch_id)
    return write


def _counts_path(changes_path: str) -> str:
    return f"{changes_path.rstrip('/')}-counts"


def cdc_ingest_stream(spark: SparkSession, records: DataFrame, changes_path: str,
                      checkpoint: str, trigger: dict | None = None):
    """Start the ingest query: decode, count skipped messages, keep each batch's latest cells.

    ``records`` is a streaming DataFrame of change records (Kafka or a file
    stream with the same columns). Progress is checkpointed after each
    micro-batch; restarting with the same checkpoint resumes where it stopped.
    """
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_write_changes(changes_path))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def message_counts(spark: SparkSession, changes_path: str) -> dict[str, int]:
    """Records seen and skipped (null or malformed) over all micro-batches of a change log."""
    counts = try_read_parquet(spark, _counts_path(changes_path))
    row = counts.agg(F.sum("records"), F.sum("skipped")).first() if counts is not None else (0, 0)
    return {"records": row[0] or 0, "skipped": row[1] or 0}


ROWS = ["table_name", "row_key", "field", "value"]
BUCKET = ["table_name", "bucket"]


def _in_buckets(touched: list) -> Column:
    """Condition on the partition columns, so that other buckets' files are not opened."""
    by_table: dict[str, list[int]] = {}
    for table, bucket in touched:
        by_table.setdefault(table, []).append(bucket)
    return reduce(or_, [(F.col("table_name") == table) & F.col("bucket").isin(own) for table, own in by_table.items()])


def publish_tables(spark: SparkSession, changes_path: str, tables_path: str, buckets: int = 64) -> DataFrame:
    """Bring the keyed tables (``table_name=`` folders) up to date with the change log and return them.

    Reads the micro-batches since the last publish and rewrites the buckets
    with changed rows. Beside the tables lie the latest cells with their
    offsets, deletes included, and the number of the last batch taken in,
    which is stored last: a publish repeated after a stop gives the same
    tables. Keep ``buckets`` the same for a folder.
    """
    root = tables_path.rstrip("/")
    published = RunLog(spark, f"{root}-published")
    upto = published.read("batches", since=published.last)
    done = upto.first()["batch_id"] if upto is not None else -1
    log = try_read_parquet(spark, changes_path)
    last = log.where(F.col("batch_id") > done).agg(F.max("batch_id")).first()[0] if log is not None else None
    if last is not None:
        bucket = F.pmod(F.xxhash64("table_name", "row_key"), F.lit(buckets)).cast("int").alias("bucket")
        cells = log.where(F.col("batch_id").between(done + 1, last)).select(*ROWS, "kafka_offset", bucket)
        touched = [tuple(row) for row in cells.select(*BUCKET).distinct().collect()]
        if touched:
            stored = try_read_parquet(spark, f"{root}-cells")
            if stored is not None:
                cells = cells.unionByName(stored.where(_in_buckets(touched)))
            merged = stage_table(spark, latest_cells(cells).select("*", bucket), "cells")
            overwrite_partitions(merged.hint("rebalance", *BUCKET), f"{root}-cells", BUCKET)
            live = stage_table(spark, live_fields(merged).select("*", bucket), "live")
            overwrite_partitions(live.hint("rebalance", *BUCKET), root, BUCKET)
            for table, number in set(touched) - {tuple(row) for row in live.select(*BUCKET).distinct().collect()}:
                overwrite_period(live.limit(0).drop("table_name"), f"{root}/table_name={table}", "bucket", number)
        published.write("batches", spark.createDataFrame([(last,)], "batch_id long"))
        published.finish()
    tables = try_read_parquet(spark, root)
    if tables is None:
        return spark.createDataFrame([], ", ".join(f"{column} string" for column in ROWS))
    return tables.select(*ROWS)


def cdc_ingest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stream the change log from its earliest record into keyed tables and return them.

    Runs until every available record is applied (``availableNow``); the
    checkpoint and tables live in a fresh folder under ``root`` (by default
    the session's checkpoint and warehouse folders).
    """
    run_root = fresh_folder(root or storage_root(spark), "cdc")
    checkpoint = fresh_folder(checkpoint_root(spark), "cdc")
    records = read_table_stream(spark, base_dir, "cdc_log")
    run_to_end(cdc_ingest_stream(spark, records, f"{run_root}/changes", checkpoint))
    return publish_tables(spark, f"{run_root}/changes", f"{run_root}/tables")


def cdc_decode_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded change records of the stored change log (batch read)."""
    return cdc_decode(read_table(spark, base_dir, "cdc_log"))
