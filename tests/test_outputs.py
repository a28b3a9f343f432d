"""What jobs write beside their result: quarantines, splits, exports, tables and views."""

from __future__ import annotations

import datetime as dt

from conftest import rows_of
from pyspark.sql import functions as F

from patronage.operators import cube as cb
from patronage.operators import lifecycle as lc
from patronage.plans import cubes, facts, lifecycle, masterdata, stored
from patronage.sources import sinks


def test_rejected_headers_are_kept_with_their_reason(spark, odd, tmp_path):
    kept = facts.erp_sale_dates(spark, odd, str(tmp_path / "rejected"))
    docs = spark.read.parquet(f"{odd}/erp_sale_docs.parquet")
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert kept.count() + rejected.count() == docs.count()
    expected = docs.where("source_code = '6000' AND (cfr_date IS NULL OR length(cfr_date) <= 10)")
    assert rows_of(rejected.select("saleid", "cfr_date").collect()) == rows_of(expected.select("saleid", "cfr_date").collect())
    assert {(r.cfr_date is None, r.reason) for r in rejected.collect()} == {
        (True, "missing confirmation time"), (False, "confirmation time without time of day")}


def test_customers_are_stored_by_completeness(spark, odd, tmp_path):
    flagged = masterdata.complete_customer_split(spark, odd, str(tmp_path / "yes"), str(tmp_path / "no"))
    for folder, flag in (("yes", 1), ("no", 0)):
        part = spark.read.parquet(str(tmp_path / folder))
        assert rows_of(part.collect()) == rows_of(flagged.where(F.col("is_complete") == flag).drop("is_complete").collect())


def test_purchases_are_staged_as_orc(spark, odd, tmp_path):
    staged = facts.purchase_settlement(spark, odd, str(tmp_path / "staged"))
    assert rows_of(spark.read.orc(str(tmp_path / "staged")).collect()) == rows_of(staged.collect())


def test_a_registered_table_follows_a_new_location(spark, tmp_path):
    for name, n in (("a", 2), ("b", 5)):
        spark.range(n).withColumn("day", F.lit("x")).write.partitionBy("day").parquet(str(tmp_path / name))
        sinks.register_table(spark, "followed", str(tmp_path / name), "id long, day string", ["day"])
        assert spark.table("followed").count() == n
    spark.range(3).write.parquet(str(tmp_path / "b" / "day=y"))
    sinks.register_table(spark, "followed", str(tmp_path / "b"), "id long, day string", ["day"])
    assert spark.table("followed").count() == 8


def test_the_star_can_be_queried_by_name(spark, sf001):
    star = stored.star_join_sales(spark, sf001, view_name="star_by_name")
    assert spark.sql("SELECT count(*), sum(amount) FROM star_by_name").first() == star.agg(F.count("*"), F.sum("amount")).first()


def test_simple_dimensions_hold_customers_with_labels_and_tiers(spark, sf001, tmp_path):
    info = {r.id: r for r in spark.read.parquet(f"{sf001}/customer_info.parquet").collect()}
    tiers = {r.customerid: r.spend_tier for r in lifecycle.tier_carry_forward(spark, sf001, "2019-05").collect()}
    daily = {r.customerid: r for r in lifecycle.customer_dim_simple(spark, sf001).collect()}
    labels = {r.customerid: r for r in lifecycle.daily_labels_simple(spark, sf001).collect()}
    assert daily.keys() == labels.keys() & tiers.keys()
    for k, r in daily.items():
        assert (r.is_new, r.is_churned, r.spend_tier) == (labels[k].is_new, labels[k].is_churned, tiers[k])
        assert r.customname == (info[k].customname if k in info else None)
    monthly = stored.customer_dim_simple_monthly(spark, sf001, str(tmp_path))
    labels = {r.customerid: r for r in lifecycle.monthly_labels_legacy(spark, sf001).collect()}
    assert {r.customerid: (r.is_new, r.is_retained, r.is_churned, r.first_date, r.spend_tier, r.phonenum) for r in monthly.collect()} == {
        k: (labels[k].is_new, labels[k].is_retained, labels[k].is_churned, labels[k].first_date, tiers[k], info[k].phone or "其他")
        for k in labels.keys() & tiers.keys() & info.keys()}
    lines = spark.read.parquet(f"{sf001}/sale_fact.parquet").join(monthly.select("customerid"), "customerid")
    assert spark.table("customer_dim_simple_sales_201906").count() == lines.count() > 0


def test_the_four_cubes_of_a_night(spark, sf001, tmp_path, monkeypatch):
    read, plain = [], cubes.read_table
    for module in (cubes, lifecycle):
        monkeypatch.setattr(module, "read_table", lambda session, base, name: read.append(name) or plain(session, base, name))
    states, state_of = [], lc.purchase_state
    monkeypatch.setattr(lc, "purchase_state", lambda days, keys, *rest, **more: states.append(keys) or state_of(days, keys, *rest, **more))
    found = cubes.nightly_cubes(spark, sf001, root=str(tmp_path)).cache()
    assert read.count("sale_fact") == 2
    assert states == [["customerid"], ["customerid", "accountid"]]
    totals = found.groupBy("cube", "gid").agg(F.sum("row_count").alias("n")).groupBy("cube").agg(
        F.min("n").alias("low"), F.max("n").alias("high")).collect()
    assert len(totals) == 4 and all(r.low == r.high for r in totals)
    for name, alone in (("group_day", cubes.sales_cube_daily(spark, sf001)),
                        ("account_month", cubes.sales_cube_monthly_account(spark, sf001))):
        assert rows_of(found.where(F.col("cube") == name).select(*alone.columns).collect()) == rows_of(alone.collect())
    assert found.where("cube LIKE 'account%' AND cityname IS NOT NULL OR cube LIKE 'group%' AND accountid IS NOT NULL").isEmpty()
    assert cb.MEASURES == found.columns[-3:]


def test_the_cubes_of_a_night_without_sales_are_empty(spark, sf001, tmp_path):
    for name in ("sale_fact", "goods", "customer_info"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        (table.limit(0) if name == "sale_fact" else table).write.parquet(f"{tmp_path}/tables/{name}.parquet")
    assert cubes.nightly_cubes(spark, f"{tmp_path}/tables", root=f"{tmp_path}/cubes").isEmpty()
