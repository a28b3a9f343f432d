"""Stored outputs: partitions replaced on rerun, other periods untouched, keyed appends."""

import datetime as dt

from pyspark.sql import functions as F

from patronage.plans import lifecycle


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: tuple((v is None, str(v)) for v in row))


def test_monthly_labels_partition_is_replaced_alone(spark, sf001, tmp_path):
    path = str(tmp_path / "monthly")
    may = lifecycle.monthly_labels_rollup(spark, sf001, "2019-05", "2019-05-31", labels_path=path)
    may_rows = _rows(may)
    june = _rows(lifecycle.monthly_labels_rollup(spark, sf001, labels_path=path))
    assert june == _rows(lifecycle.monthly_labels_rollup(spark, sf001))
    lifecycle.monthly_labels_rollup(spark, sf001, labels_path=path)
    stored = spark.read.parquet(path)
    assert stored.count() == len(may_rows) + len(june)
    assert _rows(stored.where(F.col("month") == F.lit(dt.date(2019, 5, 1)))
                 .select(*may.columns)) == may_rows


def test_monthly_tiers_write_only_the_next_month(spark, sf001, tmp_path):
    path = str(tmp_path / "tiers")
    lifecycle.monthly_tiers(spark, sf001, "2019-04", tiers_path=path)
    lifecycle.monthly_tiers(spark, sf001, "2019-05", tiers_path=path)
    before = _rows(spark.read.parquet(path))
    lifecycle.monthly_tiers(spark, sf001, "2019-05", tiers_path=path)
    after = spark.read.parquet(path)
    assert _rows(after) == before
    assert {r.month for r in after.select("month").distinct().collect()} == {
        dt.date(2019, 5, 1), dt.date(2019, 6, 1)}


def test_newcomer_append_is_keyed(spark, sf01, tmp_path):
    path = str(tmp_path / "tiers")
    first = _rows(lifecycle.newcomer_tiers(spark, sf01, tiers_path=path))
    lifecycle.newcomer_tiers(spark, sf01, tiers_path=path)
    stored = spark.read.parquet(path)
    assert stored.count() == len(first)


def test_daily_dimension_table_replaced_on_rerun(spark, sf001, tmp_path):
    root = str(tmp_path / "dims")
    plain = _rows(lifecycle.daily_customer_dimension(spark, sf001))
    lifecycle.daily_customer_dimension(spark, sf001, publish_root=root)
    again = lifecycle.daily_customer_dimension(spark, sf001, publish_root=root)
    assert _rows(again) == plain
    assert _rows(spark.table("customer_dim_group_20190630")) == plain


def test_backfill_writes_each_day_and_the_end_state(spark, sf001, tmp_path):
    labels_path, state_path = str(tmp_path / "labels"), str(tmp_path / "state")
    out = lifecycle.history_backfill_labels(spark, sf001, "2019-06-01", "2019-06-30",
                                            labels_path=labels_path, state_path=state_path)
    days = {r.as_of for r in spark.read.parquet(labels_path).select("as_of").distinct().collect()}
    assert days == {dt.date(2019, 6, 1) + dt.timedelta(days=i) for i in range(30)}
    assert _rows(out) == _rows(lifecycle.history_backfill_labels(spark, sf001, "2019-06-01",
                                                                 "2019-06-30"))
    state = spark.read.parquet(state_path)
    expect = lifecycle.purchase_state_as_of(spark, sf001, "2019-06-30")
    assert _rows(state.select(*expect.columns)) == _rows(expect)
