"""Lifecycle reports and snapshots over a table folder.

Each function reads the tables it needs from ``base_dir`` (one Parquet
file per table) and returns a lazy DataFrame; nothing is collected.
Dates are explicit parameters; no job reads the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import add_months, as_date, month_end, month_start
from ..operators import dimensions as dims
from ..operators import lifecycle as lc
from ..operators import tiers as tr
from ..session import stage_table
from ..sources import sinks
from ..sources.tables import read_table

# First month of label history for the carried-forward tier recursion.
TIER_HISTORY_START = "2017-01"


def _store_partition(spark: SparkSession, df: DataFrame, path: str | None, column: str,
                     value) -> DataFrame:
    """With a path, replace the partition ``column = value`` and return it read back."""
    return sinks.store_period(df, path, **{column: value}) if path else df


def tagged_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale lines with ``is_own``; lines of unknown products are dropped."""
    return lc.tag_ownership(read_table(spark, base_dir, "sale_fact"),
                            read_table(spark, base_dir, "goods"))


def purchase_days_of(spark: SparkSession, base_dir: str, keys: list[str]) -> DataFrame:
    return lc.purchase_days(tagged_sales(spark, base_dir), keys)


def day_level(spark: SparkSession, base_dir: str, keys: list[str], upto=None,
              reuse: bool = False) -> DataFrame:
    """Amount and lines per keys, side and purchase day, up to ``upto``.

    This is the only table the lifecycle and tier steps need, and it is
    far smaller than the sale lines. A job that uses it several times
    passes ``reuse=True``: the table is then computed once and written as
    Parquet into a new folder under the session's checkpoint folder (one
    job, no recomputation), so the sale lines are scanned once per job and
    the later stages start from a short lineage.
    """
    tagged = tagged_sales(spark, base_dir)
    if upto is not None:
        tagged = tagged.where(F.col("sdate") <= F.lit(as_date(upto)))
    days = lc.daily_totals(tagged, keys)
    if reuse:
        days = stage_table(spark, days, "day-level")
    return days


def _state_of(states: DataFrame | None, day) -> DataFrame | None:
    """The purchase state of one day from a table of several days' states (``as_of``), if there is one."""
    return None if states is None else states.where(F.col("as_of") == F.lit(as_date(day))).drop("as_of")


def _state(spark, base_dir, keys, as_of, days=None, states=None) -> DataFrame:
    if states is not None:
        return _state_of(states, as_of)
    days = days if days is not None else day_level(spark, base_dir, keys, as_of)
    return lc.purchase_state(days.where(F.col("sdate") <= F.lit(as_date(as_of))), keys)


def purchase_state_as_of(spark: SparkSession, base_dir: str, as_of="2019-06-30",
                         scope: str = "group") -> DataFrame:
    """First, previous and latest purchase day per customer (and account) and side."""
    keys = lc.scope_keys(scope)
    return _state(spark, base_dir, keys, as_of).select(
        *lc.STATE_COLUMNS, F.lit(as_date(as_of)).alias("as_of"))


def state_to_store(spark: SparkSession, base_dir: str, as_of, scope: str = "group") -> DataFrame:
    """The purchase state of a date as the nightly job stores it, from sale history alone."""
    return _state(spark, base_dir, lc.scope_keys(scope), as_of).select(*lc.STATE_COLUMNS, *lc.EVENT_COLUMNS)


def daily_labels(spark: SparkSession, base_dir: str, as_of="2019-06-30",
                 scope: str = "group", retained=("nightly", "nightly"),
                 days: DataFrame | None = None, states: DataFrame | None = None) -> DataFrame:
    """New / retained / churned labels, brand mix and ``ever_own`` on a date."""
    keys = lc.scope_keys(scope)
    return lc.label_daily(_state(spark, base_dir, keys, as_of, days, states), keys, as_of,
                          retained=tuple(retained))


def daily_labels_retained_rules(spark: SparkSession, base_dir: str, as_of="2019-06-30",
                                scope: str = "account",
                                retained=("nightly", "active")) -> DataFrame:
    """Daily labels with the "retained" rule chosen per branch (competitor active or not)."""
    return daily_labels(spark, base_dir, as_of, scope, retained)


def monthly_labels_rollup(spark: SparkSession, base_dir: str, month="2019-06",
                          through="2019-06-30", scope: str = "group",
                          days: DataFrame | None = None,
                          labels_path: str | None = None,
                          states: DataFrame | None = None) -> DataFrame:
    """One label per customer for a month (or month to date).

    With ``labels_path`` the month's partition of the stored monthly labels
    is replaced and other months are left as they are.
    """
    keys = lc.scope_keys(scope)
    days = days if days is not None else day_level(spark, base_dir, keys, through)
    labels = lc.label_monthly(days, keys, month, through, state=_state_of(states, through))
    return _store_partition(spark, labels, labels_path, "month", month_start(month))


def monthly_labels_legacy(spark: SparkSession, base_dir: str, month="2019-06",
                          through="2019-06-30", labels_path: str | None = None) -> DataFrame:
    """Legacy monthly labels without brand columns; new customers also count as retained.

    With ``labels_path`` the month's partition is replaced.
    """
    keys = ["customerid"]
    labels = lc.label_simple_month(purchase_days_of(spark, base_dir, keys), keys, month, through)
    return _store_partition(spark, labels, labels_path, "month", month_start(month))


def monthly_tiers(spark: SparkSession, base_dir: str, month="2019-05",
                  scope: str = "group", half_open: bool = False,
                  tiers_path: str | None = None) -> DataFrame:
    """Spend tier per customer and side from a month's labels, effective next month.

    With ``tiers_path`` only the tier partition of month M + 1 is replaced.
    """
    keys = lc.scope_keys(scope)
    days = day_level(spark, base_dir, keys, month_end(month), reuse=True)
    labels = lc.label_monthly(days, keys, month, month_end(month))
    tiers = tr.monthly_tiers(days, labels, keys, month, half_open)
    return _store_partition(spark, tiers, tiers_path, "month",
                            add_months(month_start(month), 1))


def half_open_tiers(spark: SparkSession, base_dir: str, month="2019-05",
                    scope: str = "group") -> DataFrame:
    """Monthly tiers with half-open bands (boundary spend moves up a tier)."""
    return monthly_tiers(spark, base_dir, month, scope, half_open=True)


def newcomer_tiers(spark: SparkSession, base_dir: str, day="2019-06-12",
                   scope: str = "group", tiers_path: str | None = None) -> DataFrame:
    """Tier of every customer side first seen on ``day``, from that day's spend.

    With ``tiers_path`` the rows are appended to the month's tier partition,
    skipping keys already stored, so a rerun adds nothing.
    """
    keys = lc.scope_keys(scope)
    tiers = tr.newcomer_tiers(day_level(spark, base_dir, keys, day), keys, day, day)
    if tiers_path:
        sinks.append_new_keys(spark, tiers, tiers_path,
                              ["customerid", "accountid", "is_own", "month"], ["month"],
                              stored_filter=F.col("month") == F.lit(month_start(day)))
    return tiers


def tiers_in_force(spark: SparkSession, base_dir: str, keys: list[str], as_of,
                   days: DataFrame | None = None, states: DataFrame | None = None) -> DataFrame:
    """Last month's tier run plus the newcomers of the month up to ``as_of``.

    ``states`` holds the purchase state of last month's end, if it is at hand.
    """
    days = days if days is not None else day_level(spark, base_dir, keys, as_of, reuse=True)
    prior = add_months(month_start(as_of), -1)
    labels = lc.label_monthly(days, keys, prior, month_end(prior), state=_state_of(states, month_end(prior)))
    return tr.tiers_in_force(days, labels, keys, as_of)


def daily_customer_dimension(spark: SparkSession, base_dir: str, as_of="2019-06-30",
                             scope: str = "group", publish_root: str | None = None,
                             prefix: str | None = None, days: DataFrame | None = None,
                             tiers: DataFrame | None = None, states: DataFrame | None = None) -> DataFrame:
    """Daily customer dimension: labels, tier in force and customer details.

    ``days`` (the scope's day table), ``tiers`` (in force on ``as_of``) and
    ``states`` (purchase states with their ``as_of``, this one among them) are
    computed unless they are at hand.

    With ``publish_root`` the rows are published as the per-day table
    ``<prefix>_<yyyyMMdd>`` (default prefix ``customer_dim_<scope>``); a
    rerun replaces that day's table.
    """
    keys = lc.scope_keys(scope)
    days = days if days is not None else day_level(spark, base_dir, keys, as_of, reuse=True)
    labels = daily_labels(spark, base_dir, as_of, scope, days=days, states=states)
    tiers = tiers if tiers is not None else tiers_in_force(spark, base_dir, keys, as_of, days)
    dim = dims.customer_dimension(labels, tiers, read_table(spark, base_dir, "customer_info"),
                                  keys, "as_of")
    if publish_root:
        name = sinks.publish_period_table(spark, dim, publish_root,
                                          prefix or f"customer_dim_{scope}",
                                          as_date(as_of).strftime("%Y%m%d"))
        return spark.table(name)
    return dim


def monthly_customer_dimension(spark: SparkSession, base_dir: str, month="2019-06",
                               through="2019-06-30", scope: str = "group",
                               publish_root: str | None = None,
                               prefix: str | None = None, days: DataFrame | None = None,
                               tiers: DataFrame | None = None, states: DataFrame | None = None) -> DataFrame:
    """Monthly customer dimension: monthly labels, the month's tiers and details.

    ``days``, ``tiers`` and ``states`` are as in :func:`daily_customer_dimension`.

    With ``publish_root`` the rows are published as the per-month table
    ``<prefix>_<yyyyMM>`` (default prefix ``customer_dim_month_<scope>``),
    replaced on rerun.
    """
    keys = lc.scope_keys(scope)
    days = days if days is not None else day_level(spark, base_dir, keys, through, reuse=True)
    labels = monthly_labels_rollup(spark, base_dir, month, through, scope, days=days, states=states)
    tiers = tiers if tiers is not None else tiers_in_force(spark, base_dir, keys, through, days)
    dim = dims.customer_dimension(labels, tiers, read_table(spark, base_dir, "customer_info"),
                                  keys, "month")
    if publish_root:
        name = sinks.publish_period_table(spark, dim, publish_root,
                                          prefix or f"customer_dim_month_{scope}",
                                          month_start(month).strftime("%Y%m"))
        return spark.table(name)
    return dim


def history_monthly_labels(spark: SparkSession, base_dir: str, month="2019-06",
                           scope: str = "group", labels_path: str | None = None) -> DataFrame:
    """Monthly labels straight from own-brand history (historical replay).

    With ``labels_path`` the month's partition is replaced.
    """
    keys = lc.scope_keys(scope)
    own = tagged_sales(spark, base_dir).where(F.col("is_own") == 1)
    labels = lc.label_history_month(own, keys, month)
    return _store_partition(spark, labels, labels_path, "month", month_start(month))


def history_tiers(spark: SparkSession, base_dir: str, month="2019-05",
                  scope: str = "group", tiers_path: str | None = None) -> DataFrame:
    """Own-brand tiers from the history labels, effective in the same month."""
    keys = lc.scope_keys(scope)
    days = day_level(spark, base_dir, keys, month_end(month), reuse=True)
    labels = lc.label_history_month(days.where(F.col("is_own") == 1), keys, month)
    tiers = tr.history_tiers(days, labels, keys, month)
    return _store_partition(spark, tiers, tiers_path, "month", month_start(month))


def history_backfill_labels(spark: SparkSession, base_dir: str, start="2019-04-01",
                            end="2019-06-30", scope: str = "group",
                            labels_path: str | None = None,
                            state_path: str | None = None) -> DataFrame:
    """Daily labels for every day of an inclusive date range, in one plan.

    With ``labels_path`` one label partition per day of the range is
    written (replacing those days only); with ``state_path`` the purchase
    state of ``end`` is stored as that day's state partition, so the
    nightly job can continue from it.
    """
    keys = lc.scope_keys(scope)
    days = purchase_days_of(spark, base_dir, keys)
    labels = lc.backfill_labels(days, keys, start, end)
    if state_path:
        state = lc.purchase_state(days.where(F.col("sdate") <= F.lit(as_date(end))), keys)
        sinks.overwrite_period(state.select(*lc.STATE_COLUMNS, *lc.EVENT_COLUMNS), state_path, "as_of", as_date(end))
    if labels_path:
        return sinks.replace_range(labels, labels_path, "as_of", as_date(start), as_date(end), together=True)
    return labels


def daily_labels_simple(spark: SparkSession, base_dir: str, as_of="2019-06-30") -> DataFrame:
    """Legacy daily labels without a brand split."""
    keys = ["customerid"]
    return lc.label_simple(purchase_days_of(spark, base_dir, keys), keys, as_of)


def daily_status_code(spark: SparkSession, base_dir: str, as_of="2019-06-30") -> DataFrame:
    """One exclusive code per customer: 0 new, 2 churned, 1 otherwise."""
    return lc.status_code(daily_labels_simple(spark, base_dir, as_of))


def tier_carry_forward(spark: SparkSession, base_dir: str, month="2019-06",
                       history_start: str = TIER_HISTORY_START) -> DataFrame:
    """Customer-level tiers of a month where churned customers keep their last tier."""
    keys = ["customerid"]
    days = day_level(spark, base_dir, keys, month_end(month), reuse=True)
    series = lc.label_month_series(days, keys, history_start, month)
    return tr.tier_carry_forward(days, series, month)


def customer_dim_simple(spark: SparkSession, base_dir: str, as_of="2019-06-30") -> DataFrame:
    """Legacy dimension: simple labels, carried-forward tiers and raw details."""
    labels = daily_labels_simple(spark, base_dir, as_of)
    tiers = tier_carry_forward(spark, base_dir, add_months(month_start(as_of), -1))
    return dims.customer_dimension_simple(labels, tiers,
                                          read_table(spark, base_dir, "customer_info"))


def customer_dim_simple_monthly(spark: SparkSession, base_dir: str, month="2019-06", through="2019-06-30",
                                publish_root: str | None = None, prefix: str = "customer_dim_simple") -> DataFrame:
    """Legacy monthly dimension: customers with labels, a carried tier and master details.

    A churned customer keeps their tier. With ``publish_root`` the rows become
    the month's table ``<prefix>_<yyyyMM>``, replaced on a rerun, and all sale
    lines joined to it the view ``<prefix>_sales_<yyyyMM>``.
    """
    labels = monthly_labels_legacy(spark, base_dir, month, through).select(
        "customerid", "month", "first_date", "is_new", "is_retained", "is_churned")
    tiers = tier_carry_forward(spark, base_dir, add_months(month_start(month), -1)).select("customerid", "spend_tier")
    dim = dims.attach_details(labels.join(tiers, "customerid"), read_table(spark, base_dir, "customer_info"), how="inner")
    if publish_root:
        label = month_start(month).strftime("%Y%m")
        dim = spark.table(sinks.publish_period_table(spark, dim, publish_root, prefix, label))
        sinks.publish_view(read_table(spark, base_dir, "sale_fact").join(dim, "customerid"), f"{prefix}_sales_{label}")
    return dim


def rolling_churn(spark: SparkSession, base_dir: str, as_of="2019-06-30") -> DataFrame:
    """Customers entering or leaving the trailing 31-day own-brand buying window."""
    own = tagged_sales(spark, base_dir).where(F.col("is_own") == 1)
    return lc.rolling_churn(own, as_of)


def brand_pairing(spark: SparkSession, base_dir: str, as_of="2019-06-30",
                  scope: str = "group") -> DataFrame:
    """Own-brand and competitor purchase dates side by side per customer."""
    keys = lc.scope_keys(scope)
    return lc.pair_sides(_state(spark, base_dir, keys, as_of), keys)


def tier_history_series(spark: SparkSession, base_dir: str, first_month="2019-01",
                        last_month="2019-06", scope: str = "group") -> DataFrame:
    """Monthly tier runs of every month in a range (each effective the next month).

    One plan over one scan of the sale lines, for tier trend reports and for
    rebuilding the tier history after a correction, instead of one job per
    month.
    """
    keys = lc.scope_keys(scope)
    days = day_level(spark, base_dir, keys, month_end(last_month), reuse=True)
    labels = lc.label_month_series(days, keys, first_month, last_month)
    return tr.tier_series(days, labels, keys, first_month, last_month)
