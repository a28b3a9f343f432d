"""Spend tiers from lifecycle labels.

Retained customers are tiered on their trailing 91-day spend divided by
three (an average month), new customers on the month's spend, and churned
customers get tier 0. All sums are exact decimals; the division by three
is folded into the cuts, so no rounding can move a boundary case.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import add_months, as_date, month_end, month_start
from ..functions.tiers import half_open_tier, spend_tier
from .lifecycle import with_account

TIER_COLUMNS = ["customerid", "accountid", "is_own", "spend_tier", "month"]
TRAILING_DAYS = 90


def _window_sums(tagged: DataFrame, keys: list[str], first: dt.date, last: dt.date,
                 by_side: bool = True) -> DataFrame:
    """Per keys (and side): trailing-window and month spend in one pass.

    The scan is restricted to ``[last - 90, last]``, which holds the month.
    """
    lo = last - dt.timedelta(days=TRAILING_DAYS)
    in_month = F.col("sdate") >= F.lit(first)
    group = [*keys, "is_own"] if by_side else list(keys)
    return (tagged.where(F.col("sdate").between(F.lit(lo), F.lit(last)))
            .groupBy(*group)
            .agg(F.sum("amount").alias("window_sum"),
                 F.sum(F.when(in_month, F.col("amount"))).alias("month_sum"),
                 F.count(F.when(in_month, 1)).alias("month_lines")))


def monthly_tiers(tagged: DataFrame, labels: DataFrame, keys: list[str], month,
                  half_open: bool = False) -> DataFrame:
    """Tier per keys and side from month M's labels, effective in month M + 1.

    ``labels`` are the monthly labels of M. Retained keys get a row per side
    with sales in the trailing window, new keys a row per side with sales in
    M, churned keys one tier-0 row on their ``ever_own`` side.
    """
    first = month_start(month)
    last = month_end(first)
    tier = half_open_tier if half_open else spend_tier
    sums = _window_sums(tagged, keys, first, last)
    lab = labels.select(*keys, "is_new", "is_retained", "is_churned", "ever_own")
    active = lab.where((F.col("is_new") == 1) | (F.col("is_retained") == 1)).join(sums, keys)
    active = active.where((F.col("is_new") == 0) | (F.col("month_lines") > 0))
    active = active.select(
        *keys, "is_own",
        F.when(F.col("is_new") == 1, tier(F.col("month_sum")))
         .otherwise(tier(F.col("window_sum"), 3)).alias("spend_tier"))
    churned = lab.where(F.col("is_churned") == 1).select(
        *keys, F.col("ever_own").alias("is_own"), F.lit(0).alias("spend_tier"))
    out = active.unionByName(churned).withColumn("month", F.lit(add_months(first, 1)))
    return with_account(out, keys).select(*TIER_COLUMNS)


def first_purchase_spend(tagged: DataFrame, keys: list[str], start, end) -> DataFrame:
    """Sides first seen in ``[start, end]``: their first day and that day's spend.

    Two aggregation levels: per keys, side and day (partially aggregated
    before the shuffle), then per keys and side over the day rows. All days
    before ``start`` count as one: they only show that the side is known.
    """
    end_d = as_date(end)
    before = F.lit(as_date(start) - dt.timedelta(days=1))
    per_day = (tagged.where(F.col("sdate") <= F.lit(end_d))
               .groupBy(*keys, "is_own", F.greatest("sdate", before).alias("sdate"))
               .agg(F.sum(F.when(F.col("sdate") > before, F.col("amount"))).alias("amount")))
    first = per_day.groupBy(*keys, "is_own").agg(
        F.min("sdate").alias("first_day"),
        F.min_by(F.col("amount"), F.col("sdate")).alias("first_amount"))
    return first.where(F.col("first_day") >= F.lit(as_date(start)))


def newcomer_tiers(tagged: DataFrame, keys: list[str], start, end=None) -> DataFrame:
    """Tier of each side first seen on a day in ``[start, end]`` from that day's spend.

    The tier is valid for the month of the first day.
    """
    end = end if end is not None else start
    first = first_purchase_spend(tagged, keys, start, end)
    out = first.select(*keys, "is_own", spend_tier(F.col("first_amount")).alias("spend_tier"),
                       F.trunc("first_day", "MM").alias("month"))
    return with_account(out, keys).select(*TIER_COLUMNS)


def tiers_in_force(tagged: DataFrame, prior_month_labels: DataFrame, keys: list[str],
                   as_of) -> DataFrame:
    """Tiers valid on ``as_of``: last month's tier run plus this month's newcomers."""
    as_of_d = as_date(as_of)
    first = month_start(as_of_d)
    prior = monthly_tiers(tagged, prior_month_labels, keys, add_months(first, -1))
    newcomers = newcomer_tiers(tagged, keys, first, as_of_d)
    return prior.unionByName(newcomers)


def history_tiers(tagged: DataFrame, labels: DataFrame, keys: list[str], month) -> DataFrame:
    """Own-brand tiers effective in the same month, from history labels.

    Retained keys: own-brand trailing spend / 3 (no row without own sales in
    the window). New keys: the month's spend over all goods. Churned: 0.
    Every row has ``is_own`` 1.
    """
    first = month_start(month)
    last = month_end(first)
    lo = last - dt.timedelta(days=TRAILING_DAYS)
    in_month = F.col("sdate") >= F.lit(first)
    own = F.col("is_own") == 1
    sums = (tagged.where(F.col("sdate").between(F.lit(lo), F.lit(last)))
            .groupBy(*keys)
            .agg(F.sum(F.when(own, F.col("amount"))).alias("own_window_sum"),
                 F.count(F.when(own, 1)).alias("own_window_lines"),
                 F.sum(F.when(in_month, F.col("amount"))).alias("month_sum")))
    lab = labels.select(*keys, "is_new", "is_retained", "is_churned")
    j = lab.join(sums, keys, "left")
    retained_ok = (F.col("is_retained") == 1) & (F.coalesce("own_window_lines", F.lit(0)) > 0)
    out = (j.where((F.col("is_new") == 1) | (F.col("is_churned") == 1) | retained_ok)
           .select(*keys, F.lit(1).alias("is_own"),
                   F.when(F.col("is_churned") == 1, 0)
                    .when(F.col("is_new") == 1, spend_tier(F.col("month_sum")))
                    .otherwise(spend_tier(F.col("own_window_sum"), 3)).alias("spend_tier"),
                   F.lit(first).alias("month")))
    return with_account(out, keys).select(*TIER_COLUMNS)


def tier_carry_forward(tagged: DataFrame, month_labels: DataFrame, last_month) -> DataFrame:
    """Customer-level tiers (no brand split) where churned customers keep their tier.

    ``month_labels`` is the monthly label series (group scope) from the first
    month of history through ``last_month``. New customers are tiered on the
    month's spend and retained ones on the trailing 91-day spend / 3, over
    all goods. A churned customer keeps the tier of the latest earlier month
    in which they were not churned: a churned customer was labelled in every
    month since then, so this is the recursive "keep last month's tier" rule
    evaluated with one window instead of a month-by-month loop. A customer
    churned since the first month has no tier and is dropped. The output
    month is the label month + 1.
    """
    last = month_end(last_month)
    # Spend per customer and day, expanded to the (at most four) month ends
    # whose trailing window contains the day.
    per_day = (tagged.where(F.col("sdate") <= F.lit(last))
               .groupBy("customerid", "sdate").agg(F.sum("amount").alias("amount"),
                                                   F.count(F.lit(1)).alias("lines")))
    candidates = F.sequence(F.trunc("sdate", "MM"),
                            F.trunc(F.date_add("sdate", TRAILING_DAYS), "MM"),
                            F.expr("INTERVAL 1 MONTH"))
    in_month = F.trunc("sdate", "MM") == F.col("month")
    windows = (per_day.withColumn("month", F.explode(candidates))
               .where(F.last_day("month") <= F.lit(last))
               .where(F.datediff(F.last_day("month"), "sdate") <= TRAILING_DAYS)
               .groupBy("customerid", "month")
               .agg(F.sum("amount").alias("window_sum"),
                    F.sum("lines").alias("window_lines"),
                    F.sum(F.when(in_month, F.col("amount"))).alias("month_sum"),
                    F.sum(F.when(in_month, F.col("lines"))).alias("month_lines")))
    lab = month_labels.select("customerid", "month", "is_new", "is_churned")
    j = lab.join(windows, ["customerid", "month"], "left")
    no_row = F.lit(-1)
    own_tier = (F.when(F.col("is_churned") == 1, F.lit(None))
                .when(F.col("is_new") == 1,
                      F.when(F.col("month_lines") > 0, spend_tier(F.col("month_sum")))
                       .otherwise(no_row))
                .otherwise(F.when(F.col("window_lines") > 0, spend_tier(F.col("window_sum"), 3))
                           .otherwise(no_row)))
    w = Window.partitionBy("customerid").orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = j.withColumn("_own", own_tier).withColumn(
        "spend_tier", F.last("_own", ignorenulls=True).over(w))
    return (carried.where(F.col("month") == F.lit(month_start(last_month)))
            .where(F.col("spend_tier") >= 0)
            .select("customerid", F.col("spend_tier").cast("int").alias("spend_tier"),
                    F.add_months("month", 1).alias("month")))


def tier_series(days: DataFrame, month_labels: DataFrame, keys: list[str], first_month,
                last_month, half_open: bool = False) -> DataFrame:
    """The monthly tier run of every month in a range, in one plan.

    ``days`` is the keys/side/day table (``amount``, ``lines``) and
    ``month_labels`` the monthly label series over the same months. Each
    day's spend is expanded to the (at most four) month ends whose trailing
    91-day window holds it, so every month's window and month sums come
    from one aggregation. Rows are those of :func:`monthly_tiers` for each
    month, with ``month`` the month they take effect.
    """
    first = month_start(first_month)
    last = month_end(last_month)
    tier = half_open_tier if half_open else spend_tier
    candidates = F.sequence(F.trunc("sdate", "MM"),
                            F.trunc(F.date_add("sdate", TRAILING_DAYS), "MM"),
                            F.expr("INTERVAL 1 MONTH"))
    in_month = F.trunc("sdate", "MM") == F.col("month")
    sums = (days.where(F.col("sdate") <= F.lit(last))
            .withColumn("month", F.explode(candidates))
            .where((F.col("month") >= F.lit(first)) & (F.last_day("month") <= F.lit(last)))
            .where(F.datediff(F.last_day("month"), "sdate") <= TRAILING_DAYS)
            .groupBy(*keys, "is_own", "month")
            .agg(F.sum("amount").alias("window_sum"),
                 F.sum(F.when(in_month, F.col("amount"))).alias("month_sum"),
                 F.sum(F.when(in_month, F.col("lines"))).alias("month_lines")))
    lab = month_labels.select(*keys, "month", "is_new", "is_retained", "is_churned", "ever_own")
    active = (lab.where((F.col("is_new") == 1) | (F.col("is_retained") == 1))
              .join(sums, [*keys, "month"])
              .where((F.col("is_new") == 0) | (F.col("month_lines") > 0))
              .select(*keys, "month", "is_own",
                      F.when(F.col("is_new") == 1, tier(F.col("month_sum")))
                       .otherwise(tier(F.col("window_sum"), 3)).alias("spend_tier")))
    churned = lab.where(F.col("is_churned") == 1).select(
        *keys, "month", F.col("ever_own").alias("is_own"), F.lit(0).alias("spend_tier"))
    out = active.unionByName(churned).withColumn("month", F.add_months("month", 1))
    return with_account(out, keys).select(*TIER_COLUMNS)
