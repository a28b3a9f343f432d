"""Reports over the sale fact and the lifecycle labels.

Reports that break customers down by an attribute of the customer
(province, city, tier) first sum the sale lines per customer, so the join
to the customer table moves one row per customer and group instead of
every line; a customer holding a large share of the lines cannot skew it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.constants import FILL_TEXT
from ..functions.dates import add_months, as_date, month_end, month_start, yyyymm
from ..operators import lifecycle as lc
from ..operators import tiers as tr
from ..sources.tables import read_table
from . import lifecycle

TRAILING_DAYS = 90


def _sales(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "sale_fact")


def _in_range(df: DataFrame, start, end) -> DataFrame:
    return df.where(F.col("sdate").between(F.lit(as_date(start)), F.lit(as_date(end))))


def _province(spark, base_dir, column: str = "provincename") -> DataFrame:
    return read_table(spark, base_dir, "customer_info").select(
        F.col("id").alias("customerid"), F.col(column).alias("_place"))


def _place_or_fill(df: DataFrame, places: DataFrame, name: str) -> DataFrame:
    return df.join(places, "customerid", "left").withColumn(
        name, F.coalesce(F.col("_place"), F.lit(FILL_TEXT))).drop("_place")


def top_customers_by_spend(spark: SparkSession, base_dir: str, start="2019-01-01",
                           end="2019-06-30", n: int = 100) -> DataFrame:
    """The ``n`` customers with the largest spend in a date range, ranked.

    Spark plans ``orderBy().limit()`` as a per-partition top-n followed by
    a merge of those small lists, so no full sort runs.
    """
    spend = (_in_range(_sales(spark, base_dir), start, end)
             .groupBy("customerid").agg(F.sum("amount").cast("decimal(38,4)").alias("spend"))
             .where(F.col("spend").isNotNull()))
    top = spend.orderBy(F.col("spend").desc(), F.col("customerid").asc()).limit(n)
    w = Window.orderBy(F.col("spend").desc(), F.col("customerid").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customerid", "spend")


def daily_spend(spark: SparkSession, base_dir: str, scope: str = "group") -> DataFrame:
    """Spend and line count per customer, brand side and sale day."""
    keys = lc.scope_keys(scope)
    out = lc.daily_totals(lifecycle.tagged_sales(spark, base_dir), keys)
    out = lc.with_account(out, keys)
    return out.select("customerid", "accountid", "is_own", "sdate",
                      F.col("amount").cast("decimal(38,4)").alias("amount"), "lines")


def purchase_days(spark: SparkSession, base_dir: str, start="2019-01-01",
                  end="2019-06-30") -> DataFrame:
    """Distinct customer and purchase-day pairs of lines with a known product."""
    goods = read_table(spark, base_dir, "goods").select("goodsid")
    lines = _in_range(_sales(spark, base_dir), start, end).join(goods, "goodsid", "left_semi")
    return lines.select("customerid", "sdate").distinct()


def own_purchase_span(spark: SparkSession, base_dir: str, start="2016-10-01",
                      end="2019-05-31", scope: str = "group") -> DataFrame:
    """First and last own-brand purchase day per customer within a date range."""
    keys = lc.scope_keys(scope)
    own = _in_range(lifecycle.tagged_sales(spark, base_dir), start, end) \
        .where(F.col("is_own") == 1)
    out = own.groupBy(*keys).agg(F.min("sdate").alias("first_own"),
                                 F.max("sdate").alias("last_own"))
    return lc.with_account(out, keys).select("customerid", "accountid", "first_own", "last_own")


def trailing_spend(spark: SparkSession, base_dir: str, end="2019-06-30",
                   scope: str = "group") -> DataFrame:
    """Trailing 91-day spend / 3 per customer and side (the retained tier basis)."""
    keys = lc.scope_keys(scope)
    last = as_date(end)
    lines = _in_range(lifecycle.tagged_sales(spark, base_dir),
                      last - dt.timedelta(days=TRAILING_DAYS), last)
    out = lines.groupBy(*keys, "is_own").agg(
        (F.sum("amount") / F.lit(3)).cast("decimal(38,6)").alias("spend"))
    return lc.with_account(out, keys).select("customerid", "accountid", "is_own", "spend")


def purchase_frequency(spark: SparkSession, base_dir: str, end="2019-06-30",
                       days: int = 31) -> DataFrame:
    """Own-brand line count per customer over the trailing ``days`` days."""
    last = as_date(end)
    own = _in_range(lifecycle.tagged_sales(spark, base_dir),
                    last - dt.timedelta(days=days - 1), last).where(F.col("is_own") == 1)
    return own.groupBy("customerid").agg(F.count(F.lit(1)).alias("lines"))


def period_comparison(spark: SparkSession, base_dir: str, month="2019-06",
                      scope: str = "group") -> DataFrame:
    """Each customer's spend in a month next to the previous month.

    One pass over both months with conditional sums, so no join is needed
    to line the two months up.
    """
    keys = lc.scope_keys(scope)
    cur_start = month_start(month)
    prev_start = add_months(cur_start, -1)
    in_cur = F.col("sdate") >= F.lit(cur_start)
    lines = _in_range(_sales(spark, base_dir), prev_start, month_end(cur_start))
    out = lines.groupBy(*keys).agg(
        F.sum(F.when(~in_cur, F.col("amount"))).cast("decimal(38,4)").alias("prev_amount"),
        F.sum(F.when(in_cur, F.col("amount"))).cast("decimal(38,4)").alias("cur_amount"))
    out = out.withColumn("change",
                         (F.col("cur_amount") - F.col("prev_amount")).cast("decimal(38,4)"))
    return lc.with_account(out, keys).select("customerid", "accountid", "prev_amount",
                                             "cur_amount", "change")


def customer_lifetime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime profile per customer: dates, active days and months, lines, spend, own share."""
    tagged = lifecycle.tagged_sales(spark, base_dir)
    own = F.col("is_own") == 1
    per_day = tagged.groupBy("customerid", "sdate").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"),
        F.sum(F.when(own, F.col("amount"))).alias("own_amount"))
    out = per_day.groupBy("customerid").agg(
        F.min("sdate").alias("first_date"), F.max("sdate").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"),
        F.count_distinct(F.trunc("sdate", "MM")).alias("active_months"),
        F.sum("lines").alias("lines"),
        F.sum("amount").cast("decimal(38,4)").alias("total_amount"),
        F.coalesce(F.sum("own_amount"), F.lit(0)).cast("decimal(38,4)").alias("own_amount"))
    share = F.when(F.col("total_amount") != 0,
                   F.col("own_amount").cast("double") / F.col("total_amount").cast("double"))
    return out.withColumn("own_share", share)


def calendar(spark: SparkSession, start, end, name: str = "day") -> DataFrame:
    """One row per day of ``[start, end]`` (a parameter-derived axis)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias(name))


def reactivations_daily(spark: SparkSession, base_dir: str, start="2019-01-01",
                        end="2019-06-30", scope: str = "group") -> DataFrame:
    """Per day, first-time own-brand buyers versus customers back after 90+ idle days.

    Read straight from the own-brand purchase days: a daily label is new
    exactly on such an event day, so no per-day labelling is needed.
    """
    keys = lc.scope_keys(scope)
    days = lifecycle.purchase_days_of(spark, base_dir, keys) \
        .where(F.col("sdate") <= F.lit(as_date(end)))
    events = lc.new_events(days, keys).where(F.col("new_day") >= F.lit(as_date(start)))
    counts = events.groupBy(F.col("new_day").alias("day")).agg(
        F.count(F.when(F.col("first_time"), 1)).alias("first_time"),
        F.count(F.when(~F.col("first_time"), 1)).alias("reactivated"))
    return calendar(spark, start, end).join(counts, "day", "left").select(
        "day", F.coalesce("first_time", F.lit(0)).cast("bigint").alias("first_time"),
        F.coalesce("reactivated", F.lit(0)).cast("bigint").alias("reactivated"))


def spend_by_tier_and_class(spark: SparkSession, base_dir: str, month="2019-06",
                            through="2019-06-30") -> DataFrame:
    """A month's sales by the customer's tier in force (-1 without one) and product class."""
    first = month_start(month)
    goods = read_table(spark, base_dir, "goods").select("goodsid", "classname", "is_own")
    lines = _in_range(_sales(spark, base_dir), first, month_end(first)).join(goods, "goodsid")
    per_customer = lines.groupBy("customerid", "classname", "is_own").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("productnumber").alias("quantity"),
        F.sum("amount").alias("amount"))
    dim = lifecycle.monthly_customer_dimension(spark, base_dir, month, through, "group") \
        .select("customerid", F.col("spend_tier").alias("_tier"))
    j = per_customer.join(dim, "customerid", "left").withColumn(
        "spend_tier", F.coalesce(F.col("_tier"), F.lit(-1)).cast("int"))
    return j.groupBy("spend_tier", "classname", "is_own").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("amount").cast("decimal(38,4)").alias("amount"))


def _month_series(spark, base_dir, first_month, last_month) -> DataFrame:
    keys = ["customerid"]
    days = lifecycle.purchase_days_of(spark, base_dir, keys)
    return lc.label_month_series(days, keys, first_month, last_month)


def monthly_lifecycle_by_province(spark: SparkSession, base_dir: str, first_month="2019-01",
                                  last_month="2019-06") -> DataFrame:
    """New, retained and churned customer counts per month and province."""
    labels = _month_series(spark, base_dir, first_month, last_month)
    placed = _place_or_fill(labels, _province(spark, base_dir), "provincename")
    return placed.groupBy("month", "provincename").agg(
        F.sum("is_new").cast("bigint").alias("new"),
        F.sum("is_retained").cast("bigint").alias("retained"),
        F.sum("is_churned").cast("bigint").alias("churned"),
        F.count(F.lit(1)).alias("customers"))


def churn_trend_monthly(spark: SparkSession, base_dir: str, first_month="2017-01",
                        last_month="2019-12") -> DataFrame:
    """Monthly new, retained and churned counts and churn rate over the history."""
    labels = _month_series(spark, base_dir, first_month, last_month)
    out = labels.groupBy("month").agg(
        F.sum("is_new").cast("bigint").alias("new"),
        F.sum("is_retained").cast("bigint").alias("retained"),
        F.sum("is_churned").cast("bigint").alias("churned"))
    total = F.col("new") + F.col("retained") + F.col("churned")
    return out.withColumn("churn_rate",
                          F.when(total > 0, F.col("churned").cast("double") / total))


def brand_mix_transitions(spark: SparkSession, base_dir: str, month="2019-06") -> DataFrame:
    """Counts of customers per (brand mix at the previous month end, at this month end).

    Both month-end labellings come from one state series; a customer not
    labelled at the earlier date has ``from_mix`` 0.
    """
    keys = ["customerid"]
    first = month_start(month)
    before, after = first - dt.timedelta(days=1), month_end(first)
    days = lifecycle.purchase_days_of(spark, base_dir, keys)
    states = lc.state_series(days, keys, month_start(before), after, period="month")
    labels = lc.label_daily(states, keys)
    pivot = labels.groupBy("customerid").agg(
        F.max(F.when(F.col("as_of") == F.lit(before), F.col("brand_mix"))).alias("from_mix"),
        F.max(F.when(F.col("as_of") == F.lit(after), F.col("brand_mix"))).alias("to_mix"))
    return (pivot.where(F.col("to_mix").isNotNull())
            .groupBy(F.coalesce("from_mix", F.lit(0)).alias("from_mix"), "to_mix")
            .agg(F.count(F.lit(1)).alias("customers")))


def tier_migration_matrix(spark: SparkSession, base_dir: str, month="2019-05") -> DataFrame:
    """How customers' spend tiers changed from one month's tier run to the next."""
    keys = ["customerid"]
    tagged = lifecycle.tagged_sales(spark, base_dir)
    days = lc.purchase_days(tagged, keys)
    first = month_start(month)
    prior = add_months(first, -1)
    before = tr.monthly_tiers(tagged, lc.label_monthly(days, keys, prior), keys, prior)
    after = tr.monthly_tiers(tagged, lc.label_monthly(days, keys, first), keys, first)
    j = before.select("customerid", "is_own", F.col("spend_tier").alias("from_tier")).join(
        after.select("customerid", "is_own", F.col("spend_tier").alias("to_tier")),
        ["customerid", "is_own"], "full_outer")
    return j.groupBy("is_own", F.coalesce("from_tier", F.lit(-1)).alias("from_tier"),
                     F.coalesce("to_tier", F.lit(-1)).alias("to_tier")).agg(
        F.count(F.lit(1)).alias("keys"))


def own_brand_share_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own-brand share of sales per customer city and sale month."""
    tagged = lifecycle.tagged_sales(spark, base_dir)
    per_customer = tagged.groupBy("customerid", yyyymm(F.col("sdate")).alias("month")).agg(
        F.sum(F.when(F.col("is_own") == 1, F.col("amount"))).alias("own_amount"),
        F.sum("amount").alias("total_amount"))
    placed = _place_or_fill(per_customer, _province(spark, base_dir, "cityname"), "cityname")
    out = placed.groupBy("month", "cityname").agg(
        F.coalesce(F.sum("own_amount"), F.lit(0)).cast("decimal(38,4)").alias("own_amount"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,4)").alias("total_amount"))
    share = F.when(F.col("total_amount") != 0,
                   F.col("own_amount").cast("double") / F.col("total_amount").cast("double"))
    return out.withColumn("share", share)


def active_customer_estimate(spark: SparkSession, base_dir: str,
                             method: str = "exact") -> DataFrame:
    """Distinct buying customers and line counts per sale month and province.

    ``exact`` (default) reduces the lines to one row per customer and month
    first - a partial aggregation before the shuffle - after which counting
    rows is an exact distinct count at no extra cost. ``sketch`` counts with
    a HyperLogLog++ sketch (``approx_count_distinct``) instead.
    """
    per_customer = _sales(spark, base_dir).groupBy(
        "customerid", yyyymm(F.col("sdate")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"))
    placed = _place_or_fill(per_customer, _province(spark, base_dir), "provincename")
    if method == "sketch":
        est = F.approx_count_distinct("customerid", 0.01)
    else:
        est = F.count(F.lit(1))
    return placed.groupBy("month", "provincename").agg(
        est.cast("double").alias("est_customers"), F.sum("lines").cast("bigint").alias("lines"))


def spend_quantile_estimate(spark: SparkSession, base_dir: str, month="2019-06",
                            accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of customers' monthly spend per province.

    ``percentile_approx`` keeps a mergeable quantile summary per province,
    so no province's spends are gathered into one list; its rank error is
    at most n / ``accuracy``.
    """
    first = month_start(month)
    spend = (_in_range(_sales(spark, base_dir), first, month_end(first))
             .groupBy("customerid").agg(F.sum("amount").alias("spend"))
             .where(F.col("spend").isNotNull()))
    placed = _place_or_fill(spend, _province(spark, base_dir), "provincename")
    q = F.percentile_approx("spend", [0.5, 0.9], accuracy)
    return placed.groupBy("provincename").agg(
        F.count(F.lit(1)).alias("customers"), q.alias("_q")).select(
        "provincename", "customers", F.col("_q")[0].cast("decimal(38,4)").alias("p50"),
        F.col("_q")[1].cast("decimal(38,4)").alias("p90"))


def churn_risk_scores(spark: SparkSession, base_dir: str, as_of="2019-03-31") -> DataFrame:
    """Churn probability within 91 days of each own-brand-active customer on ``as_of``.

    The scored customers are those the daily labels show as own-active and
    not churned; the model learns from earlier month ends only.
    """
    from ..operators.churn_model import churn_scores

    keys = ["customerid"]
    totals = lc.daily_totals(lifecycle.tagged_sales(spark, base_dir), keys)
    labels = lifecycle.daily_labels(spark, base_dir, as_of, "group")
    population = labels.where(F.col("brand_mix").isin(1, 2) & (F.col("is_churned") == 0))
    return churn_scores(totals, as_of, population=population)


def winback_candidates(spark: SparkSession, base_dir: str, as_of="2019-06-30",
                       scope: str = "group") -> DataFrame:
    """Customers lost to competitors: own brand lapsed, competitor goods still bought.

    These are the churned customers whose competitor side is active on
    ``as_of`` (brand mix 3 with own-brand purchases before), listed with
    their last own-brand day and their competitor spend and lines of the
    trailing 91 days, for sales follow-up.
    """
    keys = lc.scope_keys(scope)
    last = as_date(as_of)
    days = lifecycle.day_level(spark, base_dir, keys, last, reuse=True)
    labels = lifecycle.daily_labels(spark, base_dir, last, scope, days=days)
    lost = labels.where((F.col("is_churned") == 1) & (F.col("brand_mix") == 3)
                        & (F.col("ever_own") == 1))
    window = (days.where((F.col("is_own") == 0)
                         & F.col("sdate").between(F.lit(last - dt.timedelta(days=TRAILING_DAYS)),
                                                  F.lit(last)))
              .groupBy(*keys).agg(F.sum("amount").cast("decimal(38,4)").alias("competitor_spend"),
                                  F.sum("lines").cast("bigint").alias("competitor_lines")))
    out = lost.select(*keys, "as_of", F.col("last_date").alias("last_own_date")).join(
        window, keys, "inner")
    return lc.with_account(out, keys).select("customerid", "accountid", "as_of", "last_own_date",
                                             "competitor_spend", "competitor_lines")
