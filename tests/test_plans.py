"""Physical-plan checks: JVM-only batch jobs, no Cartesian products, dates pushed to scans."""

import pytest

from patronage.plans import analytics, cubes, facts, lifecycle, masterdata


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = {
    "daily_labels": lifecycle.daily_labels,
    "daily_labels_account": lambda s, d: lifecycle.daily_labels(s, d, scope="account"),
    "monthly_labels_rollup": lifecycle.monthly_labels_rollup,
    "history_backfill_labels": lifecycle.history_backfill_labels,
    "monthly_tiers": lifecycle.monthly_tiers,
    "daily_customer_dimension": lifecycle.daily_customer_dimension,
    "tier_carry_forward": lifecycle.tier_carry_forward,
    "gross_profit": facts.gross_profit,
    "sales_fact_load": facts.sales_fact_load,
    "customer_geography": masterdata.customer_geography,
    "customer_discovery_load": masterdata.customer_discovery_load,
    "sales_cube_daily": cubes.sales_cube_daily,
    "reactivations_daily": analytics.reactivations_daily,
    "own_brand_share_by_city": analytics.own_brand_share_by_city,
}


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_and_no_cartesian_product(spark, sf001, name):
    text = plan_text(BATCH_JOBS[name](spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in text, (name, node)


def test_date_filters_reach_the_scan(spark, sf001):
    day_level = lifecycle.day_level(spark, sf001, ["customerid"], "2019-05-31")
    for df in (lifecycle.daily_labels(spark, sf001), day_level,
               lifecycle.newcomer_tiers(spark, sf001),
               analytics.period_comparison(spark, sf001),
               facts.product_fact_monthly(spark, sf001)):
        scans = [line for line in plan_text(df).splitlines()
                 if "FileScan parquet" in line and "sale_fact" in line]
        assert scans and all("PushedFilters: [" in s and "sdate" in s.split("PushedFilters")[1]
                             for s in scans)


def test_scans_read_only_needed_columns(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        text = plan_text(lifecycle.daily_labels(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = next(line for line in text.splitlines()
                if "FileScan parquet" in line and "sale_fact" in line)
    read = scan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {field.split(":")[0] for field in read.split(",")} == {"sdate", "goodsid", "customerid"}
