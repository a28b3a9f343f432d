"""Delimited sale-line streams enriched with the product crosswalk.

Each micro-batch re-reads the crosswalk, so corrections to it apply from
the next batch on without restarting the stream. Lines are appended per
batch with the idempotent change-log sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.facts import namespace_id
from ..session import checkpoint_root, fresh_folder, storage_root
from ..sources.delimited import parse_delimited
from .changelog import all_rows, run_to_end

SALE_LINE_FIELDS = [("saledtlid", "string"), ("saleid", "string"), ("source_code", "string"),
                    ("goodsid", "string"), ("goodsqty", "bigint"), ("l_money", "decimal(19,4)")]
ENRICHED_COLUMNS = ["saledtlid", "saleid", "source_code", "goodsid", "ownproduct_id", "factor",
                    "goodsqty", "converted_qty", "l_money"]


def enrich_lines(lines: DataFrame, goods_xref: DataFrame) -> DataFrame:
    """Parsed lines joined to the crosswalk (repeats counted once); unmapped lines drop."""
    xref = goods_xref.dropDuplicates(["bus_goodsid"]).select(
        F.col("bus_goodsid").alias("_key"), "ownproduct_id", F.col("quantity").alias("factor"))
    keyed = lines.withColumn("_key", namespace_id(F.col("source_code"), F.col("goodsid")))
    j = keyed.join(xref, "_key", "inner")
    return j.select(*[c for c in ENRICHED_COLUMNS if c not in ("converted_qty",)],
                    (F.col("goodsqty") * F.col("factor")).cast("bigint").alias("converted_qty")) \
        .select(*ENRICHED_COLUMNS)


def enrich_stream(spark: SparkSession, text_stream: DataFrame,
                  load_crosswalk: Callable[[], DataFrame], root: str | None = None) -> DataFrame:
    """Parse a text stream of sale lines, enrich each batch, return all enriched lines.

    ``load_crosswalk`` is called once per micro-batch.
    """
    run_root = fresh_folder(root or storage_root(spark), "line-enrich")
    checkpoint = fresh_folder(checkpoint_root(spark), "line-enrich")
    out = f"{run_root}/lines"
    parsed = parse_delimited(text_stream, SALE_LINE_FIELDS, ",")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        enriched = enrich_lines(batch, load_crosswalk())
        enriched.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (parsed.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(per_batch).trigger(availableNow=True).start())
    run_to_end(query)
    return all_rows(spark, out)
