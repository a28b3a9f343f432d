"""Star join and sales cubes.

A cube holds line count, quantity and amount for every combination of
dimension groups: one grouping set per subset of the groups, columns of a
group present or absent together. ``gid`` identifies the set: the sum of
``2^(n-1-i)`` over the groups ``i`` left out.

Plan shape: the cube never expands raw sale lines. Lines get their product's
dimensions and are summed per customer, load month and these (so a customer
with a huge share of the lines collapses to a few rows before the join by
customer), then joined to the customer snapshot and summed again to the
finest dimension grain. Only that small table is expanded into the
grouping sets, so the expansion cost depends on dimension cardinalities,
not on the number of sale lines.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.constants import HISTORY_START

SALE_COLUMNS = ["id", "sdate", "goodsid", "customerid", "accountid", "productnumber",
                "amount", "is_gift", "pardate"]
GOODS_COLUMNS = ["goodsname", "classname", "vendor", "is_own", "competename", "shortname",
                 "shortvendor"]
SNAPSHOT_COLUMNS = ["is_new", "is_retained", "is_churned", "brand_mix", "ever_own",
                    "spend_tier", "customtype", "provincename", "cityname", "last_date"]

DAILY_GROUPS = [["pardate"], ["classname"], ["is_own"], ["is_new", "is_retained", "is_churned"],
                ["brand_mix"], ["spend_tier"], ["provincename", "cityname"]]
ACCOUNT_GROUPS = [["accountid"], ["pardate"], ["classname"], ["is_own"],
                  ["is_new", "is_retained", "is_churned"], ["brand_mix"], ["spend_tier"]]
# Lattice splits: the groups with the most distinct values (place, load month, class).
DAILY_SPLIT = (6, 0, 1)
ACCOUNT_SPLIT = (1, 2)

MEASURES = ["row_count", "quantity", "amount"]


def star_join(sales: DataFrame, snapshot: DataFrame, goods: DataFrame,
              keys: list[str]) -> DataFrame:
    """Every sale line with the labels of one customer snapshot and its product.

    Inner joins: lines whose customer is not in the snapshot, or whose
    product is unknown, drop. All history gets the one snapshot's labels.
    """
    snap = snapshot.select(*keys, *SNAPSHOT_COLUMNS)
    g = goods.select("goodsid", *GOODS_COLUMNS)
    j = sales.join(snap, keys, "inner").join(g, "goodsid", "inner")
    return j.select(*SALE_COLUMNS, *GOODS_COLUMNS, *SNAPSHOT_COLUMNS)


def line_measures(lines: DataFrame) -> DataFrame:
    """Star lines as measure rows (one line, its quantity and amount)."""
    return (lines.withColumn("row_count", F.lit(1).cast("bigint"))
            .withColumn("quantity", F.col("productnumber"))
            .withColumn("amount", F.col("amount")))


def summed_star(sales: DataFrame, snapshot: DataFrame, goods: DataFrame, keys: list[str],
                dims: list[str], extra: list[str] | None = None) -> DataFrame:
    """Star join at measure level, for one snapshot.

    Returns one row per finest combination of ``extra`` and ``dims`` with
    ``row_count``, ``quantity`` and ``amount``. Sums over only NULLs stay NULL.
    """
    grain = list(dict.fromkeys([*(extra or []), *dims]))
    return labelled_sums(sale_sums(sales, goods, keys, grain), snapshot, keys, grain)


def sale_sums(sales: DataFrame, goods: DataFrame, keys: list[str], grain: list[str]) -> DataFrame:
    """Sale lines of known products summed per ``keys`` and the columns of ``grain`` that lines or products have."""
    lines = sales.join(goods.select("goodsid", *[c for c in GOODS_COLUMNS if c in grain]), "goodsid")
    return lines.groupBy(*dict.fromkeys([*keys, *[c for c in grain if c in lines.columns]])).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("productnumber").alias("quantity"),
        F.sum("amount").alias("amount"))


def labelled_sums(sums: DataFrame, snapshot: DataFrame, keys: list[str], grain: list[str]) -> DataFrame:
    """Sums of :func:`sale_sums` per ``grain``, whose other columns come from the customer snapshot."""
    labels = [c for c in grain if c not in sums.columns]
    return _sum_measures(sums.join(snapshot.select(*keys, *labels), keys), grain)


def _sum_measures(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("row_count").alias("row_count"),
                                 F.sum("quantity").alias("quantity"),
                                 F.sum("amount").alias("amount"))


def build_cube(measured: DataFrame, groups: list[list[str]],
               fixed: list[str] | None = None, split: tuple[int, ...] = (),
               stage=None, summed: bool = False) -> DataFrame:
    """All 2^n grouping sets of ``groups`` over a measure table.

    ``measured`` has the dimension columns and ``row_count``, ``quantity``,
    ``amount``; ``fixed`` columns are kept in every set (e.g. a segment).
    The input is first summed to its finest grain, unless ``summed`` says
    that it is stored and about as small already.

    ``split`` lists groups (by index, most selective first) on which the
    lattice is divided: the sets that include such a group are expanded
    from the current table, the sets that leave it out from that table
    summed without the group, which is much smaller when the group has many
    values. Each split halves the sets expanded from the larger table.
    With ``fixed`` columns, rows that agree in these and in one such group are
    few at any size of the input; they are shuffled once, and all further
    splits are made within their partition.
    ``stage`` (a function DataFrame -> DataFrame) materialises the finest
    grain once so that the split branches share it instead of recomputing
    its whole lineage.
    """
    fixed = list(fixed or [])
    dims = list(chain.from_iterable(groups))
    n = len(groups)
    base = measured if summed else _sum_measures(measured, [*fixed, *dims])
    if stage is not None and split:
        base = stage(base)
    pieces: list[DataFrame] = []

    def expand(df: DataFrame, present: list[int], forced: set[int], near: list[int]) -> None:
        free = [i for i in present if i not in forced and i not in near]
        always = [*fixed, *[c for i in sorted(forced) for c in groups[i]]]
        kept = [*fixed, *[c for i in present for c in groups[i]]]
        if always:
            # Columns of every set decide where a row goes, so rows are shuffled before they are multiplied.
            # Fixed columns make a large table, whose partitions stay small; otherwise Spark joins the many tiny ones.
            parts = [int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2 ** len(near)] if fixed else []
            df = df.repartition(*parts, *always)
        df = df.withColumn("gid", F.lit(sum(2 ** (n - 1 - i) for i in range(n) if i not in present)))
        for step in (near, free) if near else (free,):
            bits = {c: 2 ** (n - 1 - i) for i in step for c in groups[i]}
            left_out = [sum(2 ** (n - 1 - i) for j, i in enumerate(step) if mask & (1 << j)) for mask in range(2 ** len(step))]
            df = df.withColumn("gid", F.explode(F.array(*[F.col("gid") + F.lit(x) for x in left_out]))).select("gid", *MEASURES, *[
                F.when(F.col("gid").bitwiseAND(F.lit(bits[c])) == 0, F.col(c)).alias(c) if c in bits else c for c in kept])
            df = _sum_measures(df, [*kept, "gid"])
        pieces.append(df.select(*fixed, "gid", *[
            F.col(c) if c in kept else F.lit(None).cast(measured.schema[c].dataType).alias(c) for c in dims],
            F.col("row_count").cast("bigint").alias("row_count"), F.col("quantity").cast("bigint").alias("quantity"),
            F.col("amount").cast("decimal(38,4)").alias("amount")))

    def recurse(df: DataFrame, present: list[int], forced: set[int], todo: list[int]) -> None:
        if not todo or fixed and forced:
            expand(df, present, forced, todo)
            return
        head, rest = todo[0], todo[1:]
        recurse(df, present, forced | {head}, rest)
        kept = [i for i in present if i != head]
        reduced = _sum_measures(df, [*fixed, *[c for i in kept for c in groups[i]]])
        recurse(reduced, kept, forced, rest)

    recurse(base, list(range(n)), set(), [i for i in split if 0 <= i < n])
    out = pieces[0]
    for piece in pieces[1:]:
        out = out.unionByName(piece)
    return out


def build_chosen_sets(measured: DataFrame, dims: dict[str, str], sets: list[list[str]], stage) -> DataFrame:
    """Only the listed sets of dimensions, each summed from the smallest table at hand.

    ``measured`` has ``row_count``, ``quantity``, ``amount`` and the columns
    named in ``sets``, which are some of ``dims`` (name and type). Sets are built from the widest to the
    narrowest. One that others can be summed from is kept by ``stage`` (a
    function DataFrame -> DataFrame), and each set reads the kept one with the
    fewest rows that has all its columns, so the lines behind ``measured`` are
    read once. Columns outside a row's set are NULL; ``dims`` names the set.
    """
    unknown = {column for chosen in sets for column in chosen} - set(dims)
    if unknown:
        raise ValueError(f"unknown dimensions: {', '.join(sorted(unknown))}")
    wanted = {tuple(d for d in dims if d in chosen) for chosen in sets}
    if not wanted:
        raise ValueError("no set of dimensions is listed")
    grain = tuple(d for d in dims if any(d in chosen for chosen in wanted))
    kept: list[tuple[int, tuple[str, ...], DataFrame]] = []
    pieces = []
    for chosen in sorted(wanted | {grain}, key=lambda columns: (-len(columns), columns)):
        sources = [entry for entry in kept if set(chosen) < set(entry[1])]
        source = min(sources, key=lambda entry: entry[:2])[2] if sources else measured
        # Without columns an empty input would still give one row.
        summed = _sum_measures(source, list(chosen)).where(F.col("row_count") > 0)
        if any(set(other) < set(chosen) for other in wanted):
            summed = stage(summed)
            kept.append((summed.count(), chosen, summed))
        if chosen in wanted:
            pieces.append(summed.select(
                F.lit(",".join(chosen)).alias("dims"),
                *[F.col(d) if d in chosen else F.lit(None).cast(kind).alias(d)
                  for d, kind in dims.items()],
                F.col("row_count").cast("bigint").alias("row_count"), F.col("quantity").cast("bigint").alias("quantity"),
                F.col("amount").cast("decimal(38,4)").alias("amount")))
    return reduce(DataFrame.unionByName, pieces)


def with_segment(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return df.withColumn("segment_start", F.lit(start)).withColumn("segment_end", F.lit(end))


def bucket_start(day: Column, size: int, anchor: dt.date = HISTORY_START) -> Column:
    """Start of the ``size``-day bucket holding ``day``, counted from ``anchor``."""
    offset = F.floor(F.datediff(day, F.lit(anchor)) / F.lit(size)) * F.lit(size)
    return F.date_add(F.lit(anchor), offset.cast("int"))


def with_buckets(segments: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """Each stored segment once per bucket size, with ``bucket_days`` and the ``bucket_start`` it belongs to.

    ``segments`` holds sums per ``segment_start``; every size must be a
    multiple of the segments' length, so that a segment lies in one bucket.
    """
    options = F.array(*[F.struct(F.lit(s).alias("bucket_days"),
                                 bucket_start(F.col("segment_start"), s).alias("bucket_start"))
                        for s in sizes])
    return segments.withColumn("_bucket", F.explode(options)).select(
        "*", "_bucket.bucket_days", "_bucket.bucket_start").drop("_bucket", "segment_start")


def rollup_derived(cuboid: DataFrame, lookup: DataFrame, host_key: str, attribute: str,
                   keep: list[str]) -> DataFrame:
    """Roll a cuboid up to an attribute stored outside it, via its host key.

    Sums of sums and counts; a NULL attribute forms its own group.
    """
    j = cuboid.join(lookup.select(host_key, attribute), host_key, "left")
    return j.groupBy(*keep, attribute).agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("amount").cast("decimal(38,4)").alias("amount"))


def drill_through(star: DataFrame, cell: dict[str, object]) -> DataFrame:
    """Star lines whose dimension values equal the cell's (NULL matches only NULL)."""
    cond = F.lit(True)
    for column, value in cell.items():
        cond = cond & F.col(column).eqNullSafe(F.lit(value))
    return star.where(cond).select("id", "sdate", "customerid", "goodsid", "productnumber",
                                   "amount")
