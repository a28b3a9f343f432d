"""Customer lifecycle: purchase state and new / retained / churned labels.

A customer's *state* on a side (own brand ``is_own = 1`` or competitor
``is_own = 0``) is the first, previous and latest distinct purchase day up
to a date. Labels follow from the state of both sides:

* a side is *active* when its latest purchase is at most ``threshold``
  (90) days old, *lapsed* when older, *never* when it has no purchase;
* a customer is *new* on the day they buy own brand for the first time or
  after more than ``threshold`` idle days;
* own lapsed, or competitor-only and lapsed, means churned.

Every function takes ``keys``: ``["customerid"]`` for the group-wide scope
or ``["customerid", "accountid"]`` for the per-subsidiary scope.

Plan shape: sale lines are first reduced to one row per keys, side and
purchase day (a partial aggregation before the shuffle, which also spreads
a customer with very many lines over partitions by day). Every later step
works on that day-level table and is partitioned by ``keys`` only, so the
state, the pairing of the two sides and the labels share one exchange.
"""

from __future__ import annotations

import datetime as dt
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.constants import CHURN_DAYS
from ..functions.dates import as_date, month_end, month_start

SCOPES = {"group": ["customerid"], "account": ["customerid", "accountid"]}

LABEL_COLUMNS = ["customerid", "accountid", "as_of", "first_date", "prev_date",
                 "last_date", "is_new", "is_retained", "is_churned", "brand_mix",
                 "ever_own"]
STATE_COLUMNS = ["customerid", "accountid", "is_own", "first_date", "prev_date",
                 "last_date"]
# Latest own-brand day on which the keys were new, and the own purchase day before it.
EVENT_COLUMNS = ["event_day", "event_prev"]

# Rules for "retained" on an own-active customer (first purchase day,
# reactivation day): "nightly" 1/0, "active" 1/1, "repeat" 0/0.
RETAINED_RULES = ("nightly", "active", "repeat")


def scope_keys(scope: str) -> list[str]:
    """Key columns of a scope name (``group`` or ``account``)."""
    try:
        return list(SCOPES[scope])
    except KeyError:
        raise ValueError(f"unknown scope {scope!r}; use 'group' or 'account'") from None


def with_account(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add a NULL ``accountid`` in the group scope so both scopes share a schema."""
    if "accountid" in keys or "accountid" in df.columns:
        return df
    return df.withColumn("accountid", F.lit(None).cast("bigint"))


def tag_ownership(sales: DataFrame, goods: DataFrame) -> DataFrame:
    """Sale lines with ``is_own`` of their product; lines of unknown products drop.

    ``goods`` has one row per ``goodsid``, so the inner join never duplicates
    a line. The join strategy (broadcast of the product master or a shuffle
    join) is Spark's, driven by its size estimate.
    """
    return sales.join(goods.select("goodsid", "is_own"), "goodsid", "inner") \
        .select(*sales.columns, "is_own")


def daily_totals(tagged: DataFrame, keys: list[str]) -> DataFrame:
    """Amount and line count per keys, side and sale day (the day-level table)."""
    return (tagged.groupBy(*keys, "is_own", "sdate")
            .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines")))


def group_days(account_days: DataFrame) -> DataFrame:
    """The day-level table of the whole group, summed from that of its accounts."""
    return account_days.groupBy("customerid", "is_own", "sdate").agg(
        F.sum("amount").alias("amount"), F.sum("lines").alias("lines"))


def purchase_days(tagged: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct (keys, side, day) purchase rows."""
    return tagged.select(*keys, "is_own", "sdate").distinct()


def _side_window(keys: list[str]):
    return Window.partitionBy(*keys).orderBy("is_own", "sdate")


def _same_side(offset_fn, w) -> Column:
    """``lag``/``lead`` of sdate within the same side of a keys partition."""
    return F.when(offset_fn("is_own").over(w) == F.col("is_own"), offset_fn("sdate").over(w))


def purchase_state(days: DataFrame, keys: list[str], threshold: int = CHURN_DAYS,
                   dates: list[dt.date] | None = None) -> DataFrame:
    """First, previous and latest distinct purchase day per keys and side.

    ``prev_date`` is the latest day before ``last_date``, or ``last_date``
    when the side has a single purchase day. The own side also has its latest
    new event (EVENT_COLUMNS): a first purchase, or one after more than
    ``threshold`` idle days. With ``dates`` there is a state for each of them
    (``as_of``), all from one pass over the days.
    """
    w = _side_window(keys)
    side = [*keys, "is_own"]
    marked = days.select(*keys, "is_own", "sdate").withColumn(
        "_before", _same_side(F.lag, w))
    new = (F.col("is_own") == 1) & (F.col("_before").isNull() | (F.datediff("sdate", "_before") > F.lit(threshold)))
    if dates:
        side.append("as_of")
        marked = marked.withColumn("as_of", F.explode(F.filter(F.array(*map(F.lit, dates)), lambda day: day >= F.col("sdate"))))
    state = marked.groupBy(*side).agg(
        F.min("sdate").alias("first_date"),
        F.max_by(F.coalesce("_before", "sdate"), "sdate").alias("prev_date"),
        F.max("sdate").alias("last_date"),
        F.max(F.when(new, F.col("sdate"))).alias("event_day"),
        F.max_by(F.coalesce("_before", "sdate"), F.when(new, F.col("sdate"))).alias("event_prev"))
    return with_account(state, keys)


def advance_state(state: DataFrame, day_purchases: DataFrame, keys: list[str],
                  day, threshold: int = CHURN_DAYS) -> DataFrame:
    """Fold one day's purchases into the previous state.

    First purchase: first = prev = last = day. Bought again: prev becomes the
    old last, last becomes day. No purchase: unchanged. Rows never expire. An
    own purchase that is the first, or follows more than ``threshold`` idle
    days, is the latest new event; otherwise the old one stays (NULL where
    ``state`` has none).
    """
    day_lit = F.lit(as_date(day))
    bought = day_purchases.select(*keys, "is_own").distinct().withColumn("_bought", F.lit(True))
    events = [F.col(c) if c in state.columns else F.lit(None).cast("date").alias(c) for c in EVENT_COLUMNS]
    old = state.select(*keys, "is_own", "first_date", "prev_date", "last_date", *events)
    j = old.join(bought, [*keys, "is_own"], "full_outer")
    has_old = F.col("first_date").isNotNull()
    has_new = F.col("_bought").isNotNull()
    is_event = has_new & (F.col("is_own") == 1) & (~has_old | (F.datediff(day_lit, "last_date") > F.lit(threshold)))
    out = j.select(
        *keys, "is_own",
        F.when(has_old, F.col("first_date")).otherwise(day_lit).alias("first_date"),
        F.when(has_old & has_new, F.col("last_date"))
         .when(has_old, F.col("prev_date")).otherwise(day_lit).alias("prev_date"),
        F.when(has_new, day_lit).otherwise(F.col("last_date")).alias("last_date"),
        F.when(is_event, day_lit).otherwise(F.col("event_day")).alias("event_day"),
        F.when(is_event, F.coalesce("last_date", day_lit)).otherwise(F.col("event_prev")).alias("event_prev"))
    return with_account(out, keys)


def state_series(days: DataFrame, keys: list[str], start, end,
                 period: str = "day", threshold: int = CHURN_DAYS) -> DataFrame:
    """State of every keys and side at each day (or month end) in ``[start, end]``.

    Each purchase day opens a validity range that lasts until the side's next
    purchase day; the range is clipped to ``[start, end]`` before it is
    expanded, so the output holds exactly one row per side and as-of date
    on which the side exists. ``period="month"`` yields month-end dates only.

    Own-side rows also carry the latest new event up to their purchase day
    (``_event_day`` and the previous own day before it, ``_event_prev``), a
    running value of the same window, so monthly roll-ups need no second
    pass over the purchase days.
    """
    start_d, end_d = as_date(start), as_date(end)
    w = _side_window(keys)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.min("sdate").over(Window.partitionBy(*keys, "is_own"))
    d = (days.where(F.col("sdate") <= F.lit(end_d))
         .select(*keys, "is_own", "sdate")
         .select(*keys, "is_own", "sdate",
                 _same_side(F.lag, w).alias("_before"),
                 _same_side(F.lead, w).alias("_next"),
                 first.alias("first_date")))
    event = ((F.col("is_own") == 1)
             & (F.col("_before").isNull()
                | (F.datediff("sdate", "_before") > F.lit(threshold))))
    d = (d.withColumn("_event_day", F.last(F.when(event, F.col("sdate")), ignorenulls=True)
                      .over(running))
         .withColumn("_event_prev",
                     F.last(F.when(event, F.coalesce("_before", "sdate")), ignorenulls=True)
                     .over(running))
         .withColumn("prev_date", F.coalesce("_before", "sdate")))
    valid_from = F.greatest(F.col("sdate"), F.lit(start_d))
    valid_to = F.least(F.coalesce(F.date_sub("_next", 1), F.lit(end_d)), F.lit(end_d))
    d = d.withColumn("_from", valid_from).withColumn("_to", valid_to) \
        .where(F.col("_from") <= F.col("_to"))
    if period == "day":
        d = d.withColumn("as_of", F.explode(F.sequence("_from", "_to")))
    elif period == "month":
        months = F.sequence(F.trunc("_from", "MM"), F.trunc("_to", "MM"),
                            F.expr("INTERVAL 1 MONTH"))
        d = (d.withColumn("_month", F.explode(months))
             .withColumn("as_of", F.last_day("_month"))
             .where(F.col("as_of").between(F.col("_from"), F.col("_to"))))
    else:
        raise ValueError("period must be 'day' or 'month'")
    out = d.select(*keys, "is_own", "as_of", "first_date", "prev_date",
                   F.col("sdate").alias("last_date"), "_event_day", "_event_prev")
    return with_account(out, keys)


def label_daily(state: DataFrame, keys: list[str], as_of=None,
                threshold: int = CHURN_DAYS,
                retained: tuple[str, str] = ("nightly", "nightly"),
                keep_events: bool = False) -> DataFrame:
    """New / retained / churned flags, brand mix and ``ever_own`` per keys and date.

    ``state`` holds one row per keys and side, with an ``as_of`` column for a
    series of dates or a single ``as_of`` argument. ``retained`` gives the
    rule for own-active customers whose competitor side is active and for
    the other own-active customers: ``nightly`` (did not buy that day, or
    bought again within ``threshold`` days), ``active`` (always) or
    ``repeat`` (bought again within ``threshold`` days, not on the first
    purchase day).
    """
    if as_of is not None:
        state = state.withColumn("as_of", F.lit(as_date(as_of)))

    # One row per side, so a conditional max per field pivots the two sides
    # onto one row with hash aggregation (a struct-valued max would not).
    def side(flag: int, name: str) -> list[Column]:
        return [F.max(F.when(F.col("is_own") == flag, F.col(c))).alias(f"{name}_{c}")
                for c in ("first_date", "prev_date", "last_date")]

    kept = ("_event_day", "_event_prev") if keep_events else ()
    events = [F.max(F.when(F.col("is_own") == 1, F.col(c))).alias(c) for c in kept]
    pivoted = state.groupBy(*keys, "as_of").agg(*side(1, "own"), *side(0, "comp"), *events)
    return _label_sides(pivoted, keys, threshold, retained, kept)


def _label_sides(pivoted: DataFrame, keys: list[str], threshold: int, retained: tuple[str, str],
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """The labels of :func:`label_daily` from rows with the dates of both sides (``own_`` and ``comp_``), then ``keep``."""
    for rule in retained:
        if rule not in RETAINED_RULES:
            raise ValueError(f"unknown retained rule {rule!r}")

    def nest(name: str) -> Column:
        return F.when(F.col(f"{name}_last_date").isNotNull(),
                      F.struct(*[F.col(f"{name}_{c}").alias(c)
                                 for c in ("first_date", "prev_date", "last_date")]))

    paired = pivoted.select(*keys, "as_of", nest("own").alias("own"), nest("comp").alias("comp"), *keep)
    t = F.lit(threshold)
    own_never = F.col("own").isNull()
    comp_never = F.col("comp").isNull()
    own_active = ~own_never & (F.datediff("as_of", "own.last_date") <= t)
    own_lapsed = ~own_never & ~own_active
    comp_active = ~comp_never & (F.datediff("as_of", "comp.last_date") <= t)
    comp_lapsed = ~comp_never & ~comp_active
    gap = F.datediff("own.last_date", "own.prev_date")
    is_new = (F.col("own.last_date") == F.col("as_of")) & ((gap == 0) | (gap > t))

    def rule_value(rule: str) -> Column:
        if rule == "nightly":
            return (F.col("own.last_date") < F.col("as_of")) | (gap <= t)
        if rule == "active":
            return F.lit(True)
        return (gap > 0) & (gap <= t)

    own_active_retained = F.when(comp_active, rule_value(retained[0])) \
        .otherwise(rule_value(retained[1]))

    def flag(c: Column) -> Column:
        return F.when(c, 1).otherwise(0)

    dates = F.when(own_never, F.col("comp")).otherwise(F.col("own"))
    out = paired.select(
        *keys, "as_of",
        dates.getField("first_date").alias("first_date"),
        dates.getField("prev_date").alias("prev_date"),
        dates.getField("last_date").alias("last_date"),
        F.when(own_active, flag(is_new)).otherwise(0).alias("is_new"),
        F.when(own_active, flag(own_active_retained))
         .when(own_lapsed, 0)
         .otherwise(flag(~comp_lapsed)).alias("is_retained"),
        F.when(own_active, 0).when(own_lapsed, 1)
         .otherwise(flag(comp_lapsed)).alias("is_churned"),
        F.when(own_active, F.when(comp_active, 2).otherwise(1))
         .when(own_lapsed, F.when(comp_active, 3).when(comp_lapsed, 2).otherwise(1))
         .otherwise(3).alias("brand_mix"),
        F.when(own_never, 0).otherwise(1).alias("ever_own"), *keep)
    return with_account(out, keys).select(*LABEL_COLUMNS, *keep)


def new_events(days: DataFrame, keys: list[str], threshold: int = CHURN_DAYS) -> DataFrame:
    """Own-brand purchase days on which the keys are new.

    A day is a new event when it is the first own-brand purchase day or
    follows the previous one by more than ``threshold`` days. Each event
    carries the dates of that day's label row: the own first day, the
    previous own day (the day itself for a first purchase) and the day.
    """
    w = Window.partitionBy(*keys).orderBy("sdate")
    own = days.where(F.col("is_own") == 1).select(*keys, "sdate")
    marked = own.select(*keys, "sdate",
                        F.lag("sdate").over(w).alias("_before"),
                        F.first("sdate").over(w.rowsBetween(Window.unboundedPreceding,
                                                            Window.currentRow)).alias("first_date"))
    return (marked.where(F.col("_before").isNull()
                         | (F.datediff("sdate", "_before") > F.lit(threshold)))
            .select(*keys, F.col("sdate").alias("new_day"), "first_date",
                    F.coalesce("_before", "sdate").alias("prev_date"),
                    F.col("sdate").alias("last_date"),
                    F.col("_before").isNull().alias("first_time")))


def _monthly_from_labels(labels: DataFrame, month: Column) -> DataFrame:
    """Monthly labels from labels carrying their latest new event (see :func:`state_series`).

    New (1,0,0) when the latest own-brand new event falls in the month, with
    that day's dates; otherwise churned (0,0,1) or retained (0,1,0) as
    labelled on the as-of date. Brand mix and ``ever_own`` come from the
    as-of date.
    """
    was_new = F.col("_event_day").isNotNull() & (F.col("_event_day") >= month)
    churned = ~was_new & (F.col("is_churned") == 1)
    return labels.select(
        "customerid", "accountid", month.alias("month"), "first_date",
        F.when(was_new, F.col("_event_prev")).otherwise(F.col("prev_date")).alias("prev_date"),
        F.when(was_new, F.col("_event_day")).otherwise(F.col("last_date")).alias("last_date"),
        F.when(was_new, 1).otherwise(0).alias("is_new"),
        F.when(was_new | churned, 0).otherwise(1).alias("is_retained"),
        F.when(churned, 1).otherwise(0).alias("is_churned"),
        "brand_mix", "ever_own")


def label_monthly(days: DataFrame, keys: list[str], month, through=None,
                  threshold: int = CHURN_DAYS, state: DataFrame | None = None) -> DataFrame:
    """One label per keys for a month, or month to date up to ``through``.

    New (1,0,0) when the keys were new on any day of the month, with the
    dates of the latest such day; otherwise churned (0,0,1) or retained
    (0,1,0) as labelled on ``through``. ``brand_mix`` and ``ever_own``
    come from ``through``. This equals rolling up the daily labels of every
    day of the month: only own-brand new events can make a daily label
    new, and the state already carries the latest one, so the roll-up is a
    projection of the labels of ``through``. ``state`` is the purchase state
    of that day when it is at hand; ``days`` are not read then.
    """
    first = month_start(month)
    through_d = as_date(through) if through is not None else month_end(first)
    if state is None:
        state = purchase_state(days.where(F.col("sdate") <= F.lit(through_d)), keys, threshold)
    return _label_month(state, keys, first, through_d, threshold)


def label_monthly_from_state(state: DataFrame, keys: list[str], as_of,
                             threshold: int = CHURN_DAYS) -> DataFrame:
    """The labels of :func:`label_monthly` for the month of ``as_of`` through that day, from its state alone.

    ``state`` holds the EVENT_COLUMNS, so no purchase history is read.
    """
    return _label_month(state, keys, month_start(as_of), as_of, threshold)


def _label_month(state: DataFrame, keys: list[str], first: dt.date, as_of, threshold: int) -> DataFrame:
    events = state.withColumnsRenamed({c: f"_{c}" for c in EVENT_COLUMNS})
    labels = label_daily(events, keys, as_of, threshold, keep_events=True)
    return _monthly_from_labels(labels, F.lit(first))


def label_month_series(days: DataFrame, keys: list[str], first_month, last_month,
                       threshold: int = CHURN_DAYS) -> DataFrame:
    """Monthly labels (each month through its last day) for a range of months.

    Same rules as :func:`label_monthly`, from one state series at month
    ends; the work is one row per keys and month, and every step stays in
    the partitioning by keys.
    """
    states = state_series(days, keys, month_start(first_month), month_end(last_month),
                          "month", threshold)
    labels = label_daily(states, keys, threshold=threshold, keep_events=True)
    return _monthly_from_labels(labels, F.trunc("as_of", "MM"))


def backfill_labels(days: DataFrame, keys: list[str], start, end,
                    threshold: int = CHURN_DAYS,
                    retained: tuple[str, str] = ("nightly", "nightly")) -> DataFrame:
    """Daily labels for every day of ``[start, end]`` (inclusive) in one plan.

    The output is one row per keys and day on which the keys have bought
    anything; no per-day loop runs on the driver. Days are expanded last, from
    spans in which both sides stay the same, so no step has to hold or group
    a row for every day.
    """
    return label_spans(side_spans(days, keys, as_date(start), as_date(end)), keys, threshold, retained)


def label_spans(spans: DataFrame, keys: list[str], threshold: int = CHURN_DAYS,
                retained: tuple[str, str] = ("nightly", "nightly"), keep: tuple[str, ...] = ()) -> DataFrame:
    """Daily labels of every day of the spans of :func:`side_spans`, with the columns ``keep`` of their span."""
    return _label_sides(_each_day(spans), keys, threshold, retained, keep)


def _each_day(spans: DataFrame) -> DataFrame:
    """Each span once per day (``as_of``), the days of a week in the same tasks.

    Rows are shuffled as pieces of a week and multiplied after that, so a table
    stored by day gets few files without a shuffle of every day's rows. Rows of
    a customer lie together, where their repeated values compress well.
    """
    # Spark may test a sequence before it drops spans that end before they start, so its end is never before its start.
    weeks = F.sequence(F.trunc("_from", "week"), F.trunc(F.greatest("_from", "_to"), "week"), F.expr("INTERVAL 7 DAYS"))
    pieces = spans.withColumn("_week", F.explode(weeks)).hint("rebalance", "_week").sortWithinPartitions("customerid")
    days = F.sequence(F.greatest("_from", "_week"), F.least("_to", F.date_add("_week", 6)))
    return pieces.withColumn("as_of", F.explode(days)).drop("_from", "_to", "_week")


def side_spans(days: DataFrame, keys: list[str], start: dt.date, end: dt.date) -> DataFrame:
    """Dates of both sides per keys and span of days (``_from`` to ``_to``) without a purchase after its first.

    Spans are clipped to ``[start, end]``; together they cover every day
    there on which the keys have bought anything.
    """
    w = Window.partitionBy(*keys).orderBy("sdate", "is_own")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    day = {name: F.when(F.col("is_own") == flag, F.col("sdate")) for name, flag in (("own", 1), ("comp", 0))}
    marked = days.where(F.col("sdate") <= F.lit(end)).select(
        *keys, "is_own", "sdate", F.lead("sdate").over(w).alias("_next"),
        *[F.last(c, ignorenulls=True).over(earlier).alias(f"_{name}_before") for name, c in day.items()])
    dated = marked.select(*keys, "sdate", "_next", *chain.from_iterable((
        F.min(c).over(running).alias(f"{name}_first_date"),
        F.last(F.when(c.isNotNull(), F.coalesce(f"_{name}_before", "sdate")), ignorenulls=True)
         .over(running).alias(f"{name}_prev_date"),
        F.last(c, ignorenulls=True).over(running).alias(f"{name}_last_date")) for name, c in day.items()))
    # Of several rows of one day only the last, which knows them all, has a span.
    return (dated.withColumn("_from", F.greatest("sdate", F.lit(start)))
            .withColumn("_to", F.least(F.coalesce(F.date_sub("_next", 1), F.lit(end)), F.lit(end)))
            .where("_from <= _to").drop("sdate", "_next"))


def label_history_month(own_sales: DataFrame, keys: list[str], month,
                        threshold: int = CHURN_DAYS) -> DataFrame:
    """Monthly labels straight from own-brand sales, without daily snapshots.

    ``pre`` is history before the month and ``cur`` the month. New: no
    ``pre`` or a return after more than ``threshold`` days; retained:
    bought again within ``threshold`` days, or did not buy and is still
    within ``threshold`` days at month end; churned otherwise.
    """
    first = month_start(month)
    last = month_end(first)
    in_cur = F.col("sdate") >= F.lit(first)
    agg = (own_sales.where(F.col("sdate") <= F.lit(last))
           .groupBy(*keys)
           .agg(F.min(F.when(~in_cur, F.col("sdate"))).alias("pre_min"),
                F.max(F.when(~in_cur, F.col("sdate"))).alias("pre_max"),
                F.min(F.when(in_cur, F.col("sdate"))).alias("cur_min"),
                F.max(F.when(in_cur, F.col("sdate"))).alias("cur_max")))
    t = F.lit(threshold)
    no_pre = F.col("pre_max").isNull()
    no_cur = F.col("cur_min").isNull()
    idle_end = F.datediff(F.lit(last), "pre_max")
    back_gap = F.datediff("cur_min", "pre_max")
    is_new = no_pre | (~no_cur & (back_gap > t))
    is_churned = ~is_new & no_cur & (idle_end > t)
    out = agg.select(
        *keys, F.lit(first).alias("month"),
        F.coalesce("pre_min", "cur_min").alias("first_date"),
        F.lit(None).cast("date").alias("prev_date"),
        F.coalesce("cur_max", "pre_max").alias("last_date"),
        F.when(is_new, 1).otherwise(0).alias("is_new"),
        F.when(~is_new & ~is_churned, 1).otherwise(0).alias("is_retained"),
        F.when(is_churned, 1).otherwise(0).alias("is_churned"),
        F.lit(1).alias("brand_mix"), F.lit(1).alias("ever_own"))
    out = with_account(out, keys)
    return out.select("customerid", "accountid", "month", "first_date", "prev_date",
                      "last_date", "is_new", "is_retained", "is_churned", "brand_mix",
                      "ever_own")


def label_simple(days: DataFrame, keys: list[str], as_of,
                 threshold: int = CHURN_DAYS) -> DataFrame:
    """Labels without a brand split: both sides' purchases taken together.

    New as in :func:`label_daily`; retained when idle at most ``threshold``
    days; churned when idle longer. New and retained can both be 1.
    """
    as_of_d = as_date(as_of)
    merged = (days.where(F.col("sdate") <= F.lit(as_of_d))
              .select(*keys, F.lit(1).alias("is_own"), "sdate").distinct())
    state = purchase_state(merged, keys)
    gap = F.datediff("last_date", "prev_date")
    idle = F.datediff(F.lit(as_of_d), "last_date")
    t = F.lit(threshold)
    is_new = (F.col("last_date") == F.lit(as_of_d)) & ((gap == 0) | (gap > t))
    return state.select(
        *keys, F.lit(as_of_d).alias("as_of"), "first_date", "prev_date", "last_date",
        F.when(is_new, 1).otherwise(0).alias("is_new"),
        F.when(idle <= t, 1).otherwise(0).alias("is_retained"),
        F.when(idle > t, 1).otherwise(0).alias("is_churned"))


def label_simple_month(days: DataFrame, keys: list[str], month, through=None,
                       threshold: int = CHURN_DAYS) -> DataFrame:
    """Legacy monthly labels: a customer new in the month also counts as retained.

    Both brand sides are merged into one purchase history; the latest new
    event comes with the state, as in :func:`label_monthly`.
    """
    first = month_start(month)
    through_d = as_date(through) if through is not None else month_end(first)
    merged = (days.where(F.col("sdate") <= F.lit(through_d))
              .select(*keys, F.lit(1).alias("is_own"), "sdate").distinct())
    st = state_series(merged, keys, through_d, through_d, "day", threshold)
    was_new = F.col("_event_day").isNotNull() & (F.col("_event_day") >= F.lit(first))
    churned = ~was_new & (F.datediff("as_of", "last_date") > F.lit(threshold))
    return st.select(
        *keys, F.lit(first).alias("month"), "first_date",
        F.when(was_new, F.col("_event_prev")).otherwise(F.col("prev_date")).alias("prev_date"),
        F.when(was_new, F.col("_event_day")).otherwise(F.col("last_date")).alias("last_date"),
        F.when(was_new, 1).otherwise(0).alias("is_new"),
        F.when(churned, 0).otherwise(1).alias("is_retained"),
        F.when(churned, 1).otherwise(0).alias("is_churned"))


def status_code(simple_labels: DataFrame) -> DataFrame:
    """One exclusive code per customer: 0 new, 2 churned, 1 otherwise."""
    return simple_labels.select(
        "customerid", "as_of", "last_date",
        F.when(F.col("is_new") == 1, 0).when(F.col("is_churned") == 1, 2).otherwise(1)
         .alias("status"))


def pair_sides(state: DataFrame, keys: list[str]) -> DataFrame:
    """Own-brand and competitor dates of each keys side by side on one row."""
    def pick(flag: int, col: str) -> Column:
        return F.max(F.when(F.col("is_own") == flag, F.col(col)))

    out = state.groupBy(*keys).agg(
        pick(1, "first_date").alias("own_first"), pick(1, "prev_date").alias("own_prev"),
        pick(1, "last_date").alias("own_last"), pick(0, "first_date").alias("comp_first"),
        pick(0, "prev_date").alias("comp_prev"), pick(0, "last_date").alias("comp_last"))
    out = with_account(out, keys)
    return out.select("customerid", "accountid", "own_first", "own_prev", "own_last",
                      "comp_first", "comp_prev", "comp_last")


def rolling_churn(own_lines: DataFrame, as_of, window_days: int = 31) -> DataFrame:
    """Customers entering or leaving the trailing ``window_days`` own-brand window.

    ``today`` counts lines in ``[as_of - window_days + 1, as_of]`` and
    ``yesterday`` the window one day earlier. Only customers in exactly
    one of the two windows are returned, as ``new`` or ``lost``.
    """
    as_of_d = as_date(as_of)
    lo_today = as_of_d - dt.timedelta(days=window_days - 1)
    lo_yesterday = as_of_d - dt.timedelta(days=window_days)
    hi_yesterday = as_of_d - dt.timedelta(days=1)
    counts = (own_lines.where(F.col("sdate").between(F.lit(lo_yesterday), F.lit(as_of_d)))
              .groupBy("customerid")
              .agg(F.count(F.when(F.col("sdate") >= F.lit(lo_today), 1)).alias("today_lines"),
                   F.count(F.when(F.col("sdate") <= F.lit(hi_yesterday), 1))
                   .alias("yesterday_lines")))
    today_pos = F.col("today_lines") > 0
    yest_pos = F.col("yesterday_lines") > 0
    return (counts.where(today_pos != yest_pos)
            .select("customerid", F.lit(as_of_d).alias("as_of"), "today_lines",
                    "yesterday_lines",
                    F.when(today_pos, "new").otherwise("lost").alias("status")))
