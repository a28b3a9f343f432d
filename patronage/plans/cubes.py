"""Star schema and cube jobs over a table folder."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.constants import HISTORY_START
from ..functions.dates import add_months, as_date, month_end, month_start
from ..operators import cube as cb
from ..operators import lifecycle as lc
from ..session import fresh_folder, stage_table, storage_root
from ..sources import sinks
from ..sources.tables import read_table
from . import lifecycle

# The test cell of the drill-through report: June 2019 anti-infectives, own brand.
DEFAULT_CELL = {"pardate": "201906", "classname": "抗感染", "is_own": 1}

# Dimensions a chosen set may use, in output order.
CUBE_DIMENSIONS = {
    "pardate": "string", "accountid": "bigint", "classname": "string", "vendor": "string", "is_own": "int",
    "competename": "string", "is_new": "int", "is_retained": "int", "is_churned": "int", "brand_mix": "int",
    "spend_tier": "int", "customtype": "string", "provincename": "string", "cityname": "string"}
# Vendor, brand and place reports, and spend by subsidiary.
REPORT_SETS = [[], ["vendor"], ["pardate", "vendor"], ["is_own", "competename"],
               ["customtype", "provincename", "cityname"], ["accountid", "pardate", "classname", "spend_tier"]]


def _stager(spark: SparkSession):
    """Stage the cube's finest grain once for all lattice branches."""
    return lambda df: stage_table(spark, df, "cube-grain")


def daily_snapshot(spark: SparkSession, base_dir: str, as_of) -> DataFrame:
    return lifecycle.daily_customer_dimension(spark, base_dir, as_of, "group")


def star_join_sales(spark: SparkSession, base_dir: str, as_of="2019-06-30",
                    view_name: str | None = None) -> DataFrame:
    """All sale lines with one daily customer snapshot and the product master.

    With ``view_name`` the star is published as a session view for ad hoc SQL.
    """
    star = cb.star_join(read_table(spark, base_dir, "sale_fact"),
                        daily_snapshot(spark, base_dir, as_of),
                        read_table(spark, base_dir, "goods"), ["customerid"])
    if view_name:
        sinks.publish_view(star, view_name)
    return star


def _daily_measures(spark, base_dir, as_of, sales=None, extra=None, snapshot=None) -> DataFrame:
    dims = [c for g in cb.DAILY_GROUPS for c in g]
    sales = sales if sales is not None else read_table(spark, base_dir, "sale_fact")
    snapshot = snapshot if snapshot is not None else daily_snapshot(spark, base_dir, as_of)
    return cb.summed_star(sales, snapshot, read_table(spark, base_dir, "goods"),
                          ["customerid"], dims, extra)


def sales_cube_daily(spark: SparkSession, base_dir: str, as_of="2019-06-30",
                     cube_path: str | None = None,
                     snapshot: DataFrame | None = None) -> DataFrame:
    """Group-wide cube over the daily snapshot: every combination of dimension groups.

    ``snapshot`` is the group-scope daily customer dimension of ``as_of``
    when it is already at hand (computed from the tables otherwise). With
    ``cube_path`` the stored cube is replaced by this build.
    """
    cube = cb.build_cube(_daily_measures(spark, base_dir, as_of, snapshot=snapshot),
                         cb.DAILY_GROUPS,
                         split=cb.DAILY_SPLIT, stage=_stager(spark))
    return sinks.replace_table(cube, cube_path) if cube_path else cube


def sales_cube_monthly_account(spark: SparkSession, base_dir: str, month="2019-06",
                               through="2019-06-30", cube_path: str | None = None) -> DataFrame:
    """Per-subsidiary cube over the monthly snapshot, joined on customer and account.

    With ``cube_path`` the month's partition of the stored cube is replaced.
    """
    snapshot = lifecycle.monthly_customer_dimension(spark, base_dir, month, through, "account")
    dims = [c for g in cb.ACCOUNT_GROUPS for c in g]
    measured = cb.summed_star(read_table(spark, base_dir, "sale_fact"), snapshot,
                              read_table(spark, base_dir, "goods"),
                              ["customerid", "accountid"], dims)
    cube = cb.build_cube(measured, cb.ACCOUNT_GROUPS, split=cb.ACCOUNT_SPLIT,
                         stage=_stager(spark))
    return sinks.store_period(cube, cube_path, month=str(month)) if cube_path else cube


def nightly_cubes(spark: SparkSession, base_dir: str, as_of="2019-06-30", root: str | None = None) -> DataFrame:
    """The four sales cubes of a night: daily and month-to-date snapshot, for the group and per subsidiary.

    Each is stored below ``root`` under its scope and period, so a rebuild
    replaces only that day's or month's cube. Returns all four, told apart by
    ``cube``; columns that a cube lacks are NULL. The sale lines are read
    twice in all: for purchase days and for the sums that the cubes share.
    Labels and tiers of a scope come from one pass over its purchase days.
    """
    root = root or fresh_folder(storage_root(spark), "cubes")
    month = as_date(as_of).strftime("%Y-%m")
    dates = [month_end(add_months(month_start(as_of), -1)), as_date(as_of)]  # tiers start from last month's labels
    account_days = lifecycle.day_level(spark, base_dir, lc.scope_keys("account"), as_of, reuse=True)
    sums = stage_table(spark, cb.sale_sums(read_table(spark, base_dir, "sale_fact"), read_table(spark, base_dir, "goods"),
                                           lc.scope_keys("account"), [c for g in cb.DAILY_GROUPS for c in g]), "sale-sums")
    shapes = {"group": (stage_table(spark, lc.group_days(account_days), "day-level"), cb.DAILY_GROUPS, cb.DAILY_SPLIT),
              "account": (account_days, cb.ACCOUNT_GROUPS, cb.ACCOUNT_SPLIT)}
    cubes = []
    for scope, (days, groups, split) in shapes.items():
        keys = lc.scope_keys(scope)
        states = stage_table(spark, lc.purchase_state(days, keys, dates=dates), "states", by="as_of")
        tiers = stage_table(spark, lifecycle.tiers_in_force(spark, base_dir, keys, as_of, days, states), "tiers")
        known = {"days": days, "tiers": tiers, "states": states}
        grain = ["span", *[c for g in groups for c in g]]
        snapshots = [snapshot.withColumn("span", F.lit(span)).select(*keys, *[c for c in grain if c not in (*keys, *sums.columns)])
                     for span, snapshot in (
                         ("day", lifecycle.daily_customer_dimension(spark, base_dir, as_of, scope, **known)),
                         ("month", lifecycle.monthly_customer_dimension(spark, base_dir, month, as_of, scope, **known)))]
        measured = stage_table(spark, cb.labelled_sums(sums, snapshots[0].unionByName(snapshots[1]), keys, grain), "star-sums", by="span")
        for span in ("day", "month"):
            cube = cb.build_cube(measured.where(F.col("span") == span).drop("span"), groups, split=split, summed=True)
            stored = sinks.store_period(cube, f"{root.rstrip('/')}/{scope}_{span}", period=month if span == "month" else str(as_of))
            cubes.append(stored.withColumn("cube", F.lit(f"{scope}_{span}")))
    columns = ["cube", "gid", "accountid", *[c for g in cb.DAILY_GROUPS for c in g], *cb.MEASURES]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), cubes).select(*columns)


def sales_cube_chosen_sets(spark: SparkSession, base_dir: str, as_of="2019-06-30",
                           sets: list[list[str]] | None = None) -> DataFrame:
    """Sales over the daily snapshot for just the listed combinations of CUBE_DIMENSIONS.

    For reports that need wide dimensions (vendor, competing brand, customer
    type), where every combination would be far too many. ``sets`` defaults to
    REPORT_SETS; a set listed twice counts once.
    """
    sets = REPORT_SETS if sets is None else sets
    used = [d for d in CUBE_DIMENSIONS if any(d in chosen for chosen in sets)]
    measured = cb.summed_star(read_table(spark, base_dir, "sale_fact"), daily_snapshot(spark, base_dir, as_of),
                              read_table(spark, base_dir, "goods"), ["customerid"],
                              [d for d in used if d != "accountid"], [d for d in used if d == "accountid"])
    return cb.build_chosen_sets(measured, CUBE_DIMENSIONS, sets, _stager(spark))


def cube_refresh_range(spark: SparkSession, base_dir: str, as_of="2019-06-30",
                       start="2019-06-01", end="2019-07-01",
                       cube_path: str | None = None) -> DataFrame:
    """The daily cube over sale dates in ``[start, end)`` as a separate segment.

    With ``cube_path`` only the stored segment ``start`` is replaced.
    """
    s, e = as_date(start), as_date(end)
    sales = read_table(spark, base_dir, "sale_fact").where(
        (F.col("sdate") >= F.lit(s)) & (F.col("sdate") < F.lit(e)))
    cube = cb.build_cube(_daily_measures(spark, base_dir, as_of, sales), cb.DAILY_GROUPS,
                         split=cb.DAILY_SPLIT, stage=_stager(spark))
    seg = cb.with_segment(cube, s, e).select("segment_start", "segment_end", *cube.columns)
    return sinks.store_period(seg, cube_path, segment_start=s) if cube_path else seg


def refresh_segments(spark: SparkSession, base_dir: str, path: str, as_of="2019-06-30", start=None, end=None,
                     length: int = 7) -> DataFrame:
    """Sums of the star per ``length`` days of sale dates, stored at ``path`` by ``segment_start``.

    Only segments that hold days of ``[start, end)`` are read and replaced; all
    of history by default. Keep ``as_of`` and ``length`` the same for a folder.
    Returns the refreshed segments.
    """
    sales = read_table(spark, base_dir, "sale_fact").withColumn("segment_start", cb.bucket_start(F.col("sdate"), length))
    first, last = HISTORY_START, as_date("9999-12-31")
    if start is not None:
        first = HISTORY_START + length * dt.timedelta((as_date(start) - HISTORY_START).days // length)
        sales = sales.where(F.col("sdate") >= F.lit(first))
    if end is not None:
        last = HISTORY_START + length * dt.timedelta((as_date(end) - HISTORY_START).days // -length * -1) - dt.timedelta(1)
        sales = sales.where(F.col("sdate") <= F.lit(last))
    return sinks.replace_range(_daily_measures(spark, base_dir, as_of, sales, ["segment_start"]), path,
                               "segment_start", first, last)


def merge_segments(spark: SparkSession, segments: DataFrame, sizes: tuple[int, ...] = (7, 28)) -> DataFrame:
    """The daily cube per bucket of each size, from stored segments alone."""
    return cb.build_cube(cb.with_buckets(segments, sizes), cb.DAILY_GROUPS, fixed=["bucket_days", "bucket_start"],
                         split=cb.DAILY_SPLIT, summed=True)


def cube_segment_merge(spark: SparkSession, base_dir: str, as_of="2019-06-30",
                       sizes: tuple[int, ...] = (7, 28), segments_path: str | None = None) -> DataFrame:
    """Daily-cube aggregates per 7-day and 28-day bucket of sale dates.

    The sale lines are read once, into segments of the sizes' common length
    (stored at ``segments_path``, or in a new folder); the buckets are merged from these.
    """
    path = segments_path or fresh_folder(storage_root(spark), "segments")
    return merge_segments(spark, refresh_segments(spark, base_dir, path, as_of, length=gcd(*sizes)), sizes)


def cube_rollup_derived(spark: SparkSession, base_dir: str, as_of="2019-06-30") -> DataFrame:
    """Product-level cuboid rolled up to the vendor through the product key."""
    goods = read_table(spark, base_dir, "goods")
    cuboid = cb.summed_star(read_table(spark, base_dir, "sale_fact"), daily_snapshot(spark, base_dir, as_of), goods,
                            ["customerid"], ["pardate", "goodsid"])
    return cb.rollup_derived(cuboid, goods, "goodsid", "vendor", ["pardate"])


def cube_drill_through(spark: SparkSession, base_dir: str, as_of="2019-06-30",
                       cell: dict | None = None) -> DataFrame:
    """The individual sale lines behind one cube cell."""
    return cb.drill_through(star_join_sales(spark, base_dir, as_of), cell or DEFAULT_CELL)

