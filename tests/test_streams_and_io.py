"""CDC apply, streaming jobs against their batch equivalents, and storage round trips."""

import datetime as dt
import json

from pyspark.sql import functions as F

from patronage.plans import analytics, facts, lifecycle, masterdata
from patronage.sources.cells import decode_cells, encode_cells
from patronage.streaming import cdc, changelog, spend

RECORD_SCHEMA = ("topic string, kafka_partition int, kafka_offset long, key string, "
                 "value string, ts timestamp")


def _record(offset, value):
    return ("srv.public.items", 0, offset, '{"a":"x","b":"7"}', value,
            dt.datetime(2019, 12, 1) + dt.timedelta(minutes=offset))


# Made-up change records for the test.
SEQUENCE = [
    _record(1, json.dumps({"op": "c", "after": {"p": "1", "q": "2"}})),
    _record(2, json.dumps({"op": "u", "after": {"p": "3"}})),
    _record(3, json.dumps({"op": "u", "after": {"q": None}})),
    _record(4, json.dumps({"op": "d", "after": None})),
    _record(5, None),
    _record(6, json.dumps({"op": "r", "after": {"p": "9"}})),
    _record(7, json.dumps({"op": "x", "after": {"p": "0"}})),
    _record(8, '{"op":"u","after":{"p":'),
]


def _ingest(spark, tmp_path, records, files, name):
    folder = tmp_path / f"{name}-in"
    df = spark.createDataFrame(records, RECORD_SCHEMA)
    df.repartition(files).write.parquet(str(folder / "cdc_log.parquet"))
    stream = (spark.readStream.schema(df.schema).option("maxFilesPerTrigger", "1")
              .parquet(str(folder / "cdc_log.parquet")))
    changes = str(tmp_path / f"{name}-changes")
    query = cdc.cdc_ingest_stream(spark, stream, changes, str(tmp_path / f"{name}-ckpt"))
    changelog.run_to_end(query)
    return cdc.publish_tables(spark, changes, str(tmp_path / f"{name}-tables"))


def test_decode_targets_table_and_row_key(spark):
    decoded = cdc.cdc_decode(spark.createDataFrame(SEQUENCE, RECORD_SCHEMA)).collect()
    assert len(decoded) == 6
    assert {(r.table_name, r.row_key) for r in decoded} == {("items", "x|7")}
    assert decoded[2].after == {"q": None}


def test_change_sequence_final_row(spark, tmp_path):
    rows = _ingest(spark, tmp_path, SEQUENCE, 1, "one").collect()
    assert {(r.table_name, r.row_key, r.field, r.value) for r in rows} == {("items", "x|7", "p", "9")}


def test_partial_sequence_keeps_empty_string_for_null(spark, tmp_path):
    rows = _ingest(spark, tmp_path, SEQUENCE[:3], 1, "part").collect()
    assert {(r.field, r.value) for r in rows} == {("p", "3"), ("q", "")}


def test_result_independent_of_batches_and_redelivery(spark, sf001, tmp_path):
    log = spark.read.parquet(f"{sf001}/cdc_log.parquet")
    records = [tuple(r) for r in log.collect()]
    shuffled = list(reversed(records)) + records[:50]
    one = _ingest(spark, tmp_path, records, 1, "single")
    many = _ingest(spark, tmp_path, shuffled, 7, "many")
    key = ["table_name", "row_key", "field", "value"]
    assert sorted(map(tuple, one.select(*key).collect())) == \
        sorted(map(tuple, many.select(*key).collect()))


def test_stream_daily_spend_equals_batch(spark, sf001, tmp_path):
    streamed = spend.stream_daily_spend(spark, sf001, root=str(tmp_path))
    batch = analytics.daily_spend(spark, sf001).drop("accountid")
    cols = ["customerid", "is_own", "sdate", "amount", "lines"]
    assert sorted(map(tuple, streamed.select(*cols).collect())) == \
        sorted(map(tuple, batch.select(*cols).collect()))


def test_stream_first_purchases_matches_state(spark, sf001, tmp_path):
    first = spend.stream_first_purchases(spark, sf001, root=str(tmp_path))
    state = lifecycle.purchase_state_as_of(spark, sf001, "2019-12-31")
    a = {(r.customerid, r.is_own): r.first_date for r in first.collect()}
    b = {(r.customerid, r.is_own): r.first_date for r in state.collect()}
    assert a == b
    days = {(r.customerid, r.is_own, r.sdate): r.lines for r in analytics.daily_spend(spark, sf001).collect()}
    assert all(r.first_day_lines == days[r.customerid, r.is_own, r.first_date] for r in first.collect())


def test_export_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "export")
    safe = masterdata.customer_info_export(spark, sf001, out)
    schema = spark.read.parquet(f"{sf001}/customer_info.parquet").schema
    back = masterdata.read_customer_export(spark, out, schema)
    assert back.where(F.col("address").contains(",")).count() == 0
    blank_as_null = [F.nullif(F.col(c), F.lit("")).alias(c) if c != "id" else F.col(c)
                     for c in safe.columns]
    assert sorted(map(tuple, back.collect()), key=str) == \
        sorted(map(tuple, safe.select(*blank_as_null).collect()), key=str)


def test_export_keeps_spaces_quotes_backslashes_and_line_breaks(spark, tmp_path):
    texts = [" outer ", 'a "b" c', '"', "back\\slash\\", "two\nlines", 'end\\"', 'x\n"y"\\\nz']
    (tmp_path / "tables").mkdir()
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, address string")
    rows.write.parquet(str(tmp_path / "tables/customer_info.parquet"))
    masterdata.customer_info_export(spark, str(tmp_path / "tables"), str(tmp_path / "export"))
    back = masterdata.read_customer_export(spark, str(tmp_path / "export"), rows.schema)
    assert dict(map(tuple, back.collect())) == dict(enumerate(texts))


def test_cells_round_trip_keeps_highest_version(spark):
    rows = spark.createDataFrame([("k1", "a", None), ("k2", "b", "c")], "rk string, x string, y string")
    cells = encode_cells(rows, "rk", {"X": "x", "Y": "y"})
    newer = encode_cells(rows.where("rk = 'k2'").withColumn("z", F.lit("new")), "rk", {"X": "z"},
                         version=2)
    got = {r.row_key: (r.X, r.Y) for r in decode_cells(cells.unionByName(newer), ["X", "Y"]).collect()}
    assert got == {"k1": ("a", None), "k2": ("new", "c")}


def test_cell_load_equals_erp_load(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/erp_sale_docs.parquet").where("source_code = '3000'")
    lines = spark.read.parquet(f"{sf01}/erp_sale_rows.parquet").where("source_code = '3000'")
    header = encode_cells(docs, "saleid", {"DANJBH": "saleid", "WANGLDWID": "customerid",
                                           "RQ": "cfr_date"})
    body = encode_cells(lines, "saledtlid", {"DANJXH": "saledtlid", "DANJBH": "saleid",
                                             "SHANGPID": "goodsid", "SHUL": "goodsqty",
                                             "HANSJE": "l_money"})
    from_cells = facts.sales_fact_from_cells(spark, sf01, header, body, "2019-06", "3000")
    direct = facts.sales_fact_load(spark, sf01, "2019-06", "3000")
    assert sorted(map(tuple, from_cells.collect())) == sorted(map(tuple, direct.collect()))


def test_fact_partition_rerun_replaces(spark, sf01, tmp_path):
    path = str(tmp_path / "fact")
    facts.sales_fact_load(spark, sf01, "2019-06", "6000", fact_path=path)
    facts.sales_fact_load(spark, sf01, "2019-06", "3000", fact_path=path)
    n = spark.read.parquet(path).count()
    facts.sales_fact_load(spark, sf01, "2019-06", "6000", fact_path=path)
    assert spark.read.parquet(path).count() == n


def test_skipped_messages_are_counted(spark, tmp_path):
    folder = tmp_path / "count-in"
    df = spark.createDataFrame(SEQUENCE, RECORD_SCHEMA)
    df.coalesce(1).write.parquet(str(folder / "cdc_log.parquet"))
    stream = spark.readStream.schema(df.schema).parquet(str(folder / "cdc_log.parquet"))
    query = cdc.cdc_ingest_stream(spark, stream, str(tmp_path / "count-changes"),
                                  str(tmp_path / "count-ckpt"))
    changelog.run_to_end(query)
    assert cdc.message_counts(spark, str(tmp_path / "count-changes")) == {"records": 8, "skipped": 2}


def test_restart_resumes_from_the_checkpoint(spark, sf001, tmp_path):
    """Stop after part of the log, add the rest, restart on the same checkpoint: same tables."""
    log = spark.read.parquet(f"{sf001}/cdc_log.parquet")
    records = [tuple(r) for r in log.orderBy("kafka_offset").collect()]
    half = len(records) // 2
    inbox = tmp_path / "inbox"
    changes, ckpt = str(tmp_path / "changes"), str(tmp_path / "ckpt")

    def drop(rows, name):
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(str(inbox / name))

    def run():
        stream = (spark.readStream.schema(log.schema).option("recursiveFileLookup", "true")
                  .parquet(str(inbox)))
        changelog.run_to_end(cdc.cdc_ingest_stream(spark, stream, changes, ckpt))

    drop(records[:half], "part1")
    run()
    batches_after_first = len(list((tmp_path / "changes").glob("batch_id=*")))
    drop(records[half:], "part2")
    run()
    assert len(list((tmp_path / "changes").glob("batch_id=*"))) > batches_after_first
    resumed = cdc.publish_tables(spark, changes, str(tmp_path / "tables"))
    single = _ingest(spark, tmp_path, records, 1, "single-run")
    key = ["table_name", "row_key", "field", "value"]
    assert sorted(map(tuple, resumed.select(*key).collect())) == \
        sorted(map(tuple, single.select(*key).collect()))


def test_a_publish_rewrites_only_changed_buckets(spark, tmp_path):
    """Made-up rows change over three batches; one is deleted, all others keep their files."""
    changes, tables = str(tmp_path / "changes"), tmp_path / "tables"

    def record(row, offset, op, after):
        return ("srv.public.items", 0, offset, json.dumps({"a": str(row)}), json.dumps({"op": op, "after": after}),
                dt.datetime(2019, 12, 1))

    def publish(batch, records):
        cdc._write_changes(changes)(spark.createDataFrame(records, RECORD_SCHEMA), batch)
        rows = cdc.publish_tables(spark, changes, str(tables), buckets=8)
        files = {f.relative_to(tables): f.parent for f in tables.rglob("*.parquet")}
        return {(r.row_key, r.field): r.value for r in rows.collect()}, files

    first, before = publish(0, [record(i, i, "c", {"p": str(i)}) for i in range(40)])
    assert len(first) == 40 and len(set(before.values())) == 8
    second, after = publish(1, [record(7, 50, "u", {"q": "x"}), record(7, 50, "u", {"q": "x"})])
    assert second == first | {("7", "q"): "x"}
    assert len({before[f] for f in before.keys() - after.keys()}) == 1
    third, _ = publish(2, [record(7, 51, "d", None), record(3, 2, "u", {"p": "too late"})])
    assert third == {cell: value for cell, value in first.items() if cell[0] != "7"}
    emptied, _ = publish(3, [record(i, 60 + i, "d", None) for i in range(40)])
    assert emptied == {}
    assert cdc.publish_tables(spark, changes, str(tables), buckets=8).count() == 0
    assert cdc.message_counts(spark, changes) == {"records": 84, "skipped": 0}


def test_daily_spend_stream_restart_counts_each_line_once(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/sale_fact.parquet")
    inbox = tmp_path / "lines"
    first, second = lines.randomSplit([0.5, 0.5], seed=7)
    goods = spark.read.parquet(f"{sf001}/goods.parquet")
    changes, ckpt = str(tmp_path / "changes"), str(tmp_path / "ckpt")

    def run():
        stream = (spark.readStream.schema(lines.schema).option("recursiveFileLookup", "true")
                  .parquet(str(inbox)))
        from patronage.operators.lifecycle import tag_ownership

        query = (spend.live_daily_spend(tag_ownership(stream, goods)).writeStream
                 .outputMode("update").option("checkpointLocation", ckpt)
                 .foreachBatch(changelog.batch_writer(changes)).trigger(availableNow=True).start())
        changelog.run_to_end(query)

    first.write.parquet(str(inbox / "a"))
    run()
    run()
    second.write.parquet(str(inbox / "b"))
    run()
    got = changelog.latest_rows(spark, changes, spend.SPEND_KEYS)
    want = analytics.daily_spend(spark, sf001).drop("accountid")
    cols = ["customerid", "is_own", "sdate", "amount", "lines"]
    assert sorted(map(tuple, got.select(*cols).collect())) == \
        sorted(map(tuple, want.select(*cols).collect()))


def test_decode_against_python_json(spark, sf01):
    """Brute force: parse every record with the json module and compare."""
    log = spark.read.parquet(f"{sf01}/cdc_log.parquet").collect()
    expect = []
    for r in log:
        try:
            value = json.loads(r.value) if r.value is not None else None
        except ValueError:
            value = None
        if not isinstance(value, dict):
            continue
        key = json.loads(r.key)
        after = value.get("after")
        after = None if after is None else {k: (None if v is None else str(v)) for k, v in after.items()}
        expect.append((r.topic.split(".")[2], "|".join(str(v) for v in key.values()),
                       value.get("op"), None if after is None else tuple(sorted(after.items())),
                       r.kafka_partition, r.kafka_offset))
    got = [(r.table_name, r.row_key, r.op,
            None if r.after is None else tuple(sorted(r.after.items())), r.kafka_partition,
            r.kafka_offset) for r in cdc.cdc_decode_table(spark, sf01).collect()]
    assert sorted(got, key=str) == sorted(expect, key=str)


def test_spend_quantiles_within_rank_tolerance(spark, sf01):
    out = {r.provincename: r for r in analytics.spend_quantile_estimate(spark, sf01).collect()}
    sales = spark.read.parquet(f"{sf01}/sale_fact.parquet").where(
        "sdate between date'2019-06-01' and date'2019-06-30'")
    info = spark.read.parquet(f"{sf01}/customer_info.parquet")
    spend = (sales.groupBy("customerid").agg(F.sum("amount").alias("spend"))
             .where("spend is not null")
             .join(info.select(F.col("id").alias("customerid"), "provincename"), "customerid", "left")
             .withColumn("provincename", F.coalesce("provincename", F.lit("其他"))))
    groups: dict = {}
    for r in spend.collect():
        groups.setdefault(r.provincename, []).append(r.spend)
    assert set(groups) == set(out)
    for prov, values in groups.items():
        values.sort()
        n = len(values)
        assert out[prov].customers == n
        for q, got in ((0.5, out[prov].p50), (0.9, out[prov].p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_enrich_stream_equals_batch_join(spark, sf001, tmp_path):
    from patronage.streaming import enrich

    rows = spark.read.parquet(f"{sf001}/erp_sale_rows.parquet")
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(""))
             for c in ("saledtlid", "saleid", "source_code", "goodsid", "goodsqty", "l_money")]
    folder = str(tmp_path / "text")
    rows.select(F.concat_ws(",", *parts).alias("value")).repartition(3).write.text(folder)
    stream = spark.readStream.option("maxFilesPerTrigger", "1").text(folder)
    xref = spark.read.parquet(f"{sf001}/goods_xref.parquet")
    got = enrich.enrich_stream(spark, stream, lambda: xref, root=str(tmp_path / "out"))
    want = enrich.enrich_lines(rows.select("saledtlid", "saleid", "source_code", "goodsid",
                                           "goodsqty", "l_money"), xref)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
