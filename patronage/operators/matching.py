"""Rows whose names differ by at most one character.

Two names are one edit apart when deleting one character makes them meet. Each
distinct name gives signatures for the ways this can happen, and equal
signatures bring candidates together in an ordinary equality join, so no two
names are compared that do not already share all but one character:

* equal names share the name itself;
* a name with an extra character shares the shorter name with one deletion;
* names with one character replaced share what is left without it, and its place.

Each pair meets in exactly one of these ways.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage_table
from .components import connected_components

EQUAL, LEFT_SHORTER, LEFT_LONGER, REPLACED = range(4)


def _without(name: Column, place: Column) -> Column:
    return F.concat(F.substring(name, F.lit(1), place - 1), F.substring(name, place + 1, F.length(name)))


def _signatures(names: DataFrame, shorter: int, longer: int) -> DataFrame:
    """``names`` once per signature; ``shorter`` and ``longer`` name its part in pairs of unequal length."""
    name = F.col("name")
    places = F.sequence(F.lit(1), F.length(name))
    cut = F.array_distinct(F.transform(places, lambda i: F.xxhash64(F.lit(longer), _without(name, i))))
    replaced = F.transform(places, lambda i: F.xxhash64(F.lit(REPLACED), i, _without(name, i)))
    whole = F.array(F.xxhash64(F.lit(EQUAL), name), F.xxhash64(F.lit(shorter), name))
    return names.withColumn("signature", F.explode(F.concat(whole, cut, replaced)))


def distinct_names(rows: DataFrame, name: str, within: str) -> DataFrame:
    """Distinct non-empty names and the group they are compared in."""
    return (rows.select(F.col(name).alias("name"), F.col(within).alias("within"))
            .where(F.col("within").isNotNull() & (F.col("name") != "")).distinct())


def one_edit_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of names at most one edit apart: ``within, left_name, right_name, distance``.

    Both inputs have distinct ``name, within`` rows; only names with equal
    ``within`` pair. An edit inserts, deletes or replaces one character (code
    point). Text is compared as it is. Signatures are 64-bit hashes, so each
    pair is checked by its edit distance. A name of n characters has about 2n
    signatures.
    """
    a = _signatures(left, LEFT_SHORTER, LEFT_LONGER).withColumnRenamed("name", "left_name")
    b = _signatures(right, LEFT_LONGER, LEFT_SHORTER).withColumnRenamed("name", "right_name")
    same = F.col("left_name") == F.col("right_name")
    # Equal names also share what is left without any one place; they count once, by the name itself.
    by_name = F.col("signature") == F.xxhash64(F.lit(EQUAL), F.col("left_name"))
    return (a.join(b, ["within", "signature"])
            .where(F.when(same, by_name).otherwise(F.levenshtein("left_name", "right_name", 1) == 1))
            .select("within", "left_name", "right_name", F.when(same, 0).otherwise(1).alias("distance")))


def match_by_name(left: DataFrame, right: DataFrame, left_name: str, right_name: str, within: str) -> DataFrame:
    """Every pair of rows in the same ``within`` whose names are at most one edit apart.

    Columns of both sides and ``distance``; apart from ``within`` their names
    must differ. Names are compared once however many rows carry them. Rows
    with a null or empty name, or a null ``within``, pair with nothing.
    """
    pairs = one_edit_names(distinct_names(left, left_name, within), distinct_names(right, right_name, within))
    pairs = pairs.select(F.col("within").alias(within), F.col("left_name").alias(left_name),
                         F.col("right_name").alias(right_name), "distance")
    return left.join(pairs, [within, left_name]).join(right, [within, right_name])


def near_name_links(nodes: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all names at most one edit apart, without one link per pair.

    ``nodes`` has distinct ``name, within`` rows, each with its ``node``. Names
    that are equal but for the character in one place are all one edit apart,
    so each links to the smallest of them only; a name that is another one
    with a character more links to that one. A name of n characters has at
    most 2n links, however many others are near it.
    """
    name = F.col("name")
    places = F.sequence(F.lit(1), F.length(name))
    replaced = F.transform(places, lambda i: F.struct(i.alias("place"), _without(name, i).alias("rest")))
    shorter = F.array_distinct(F.transform(places, lambda i: F.struct(F.lit(0).alias("place"), _without(name, i).alias("rest"))))
    whole = F.array(F.struct(F.lit(-1).alias("place"), name.alias("rest")))
    keyed = nodes.select("within", "node", F.explode(F.concat(whole, replaced, shorter)).alias("key")).select(
        "within", "node", "key.rest", F.greatest("key.place", F.lit(0)).alias("place"),
        F.when(F.col("key.place") != 0, F.col("node")).alias("centre"))
    alike = Window.partitionBy("within", "rest", "place")
    return keyed.select(F.col("node").alias("a"), F.min("centre").over(alike).alias("b")).where("a <> b")


def near_name_groups(rows: DataFrame, key: str, name: str, within: str) -> DataFrame:
    """Rows connected by names at most one edit apart in the same ``within``, however long the chain.

    Returns ``rows`` with ``group_id``, the smallest ``key`` (a unique long) of
    the group, and ``members``, its number of rows; rows without a partner
    drop. Each distinct name is one node of the graph, so a name that many
    rows carry is compared once and makes no links among its own rows. Null
    and empty names, and null or empty ``within``, link with nothing.
    """
    spark = rows.sparkSession
    named = rows.where((F.col(name) != "") & (F.col(within) != ""))
    nodes = stage_table(spark, named.groupBy(F.col(within).alias("within"), F.col(name).alias("name")).agg(
        F.min(key).alias("node"), F.count(F.lit(1)).alias("held")), "names")
    grouped = nodes.join(connected_components(near_name_links(nodes)).hint("merge"), "node", "left").withColumn(
        "group_id", F.coalesce("component", "node"))
    sizes = grouped.groupBy("group_id").agg(F.sum("held").alias("members")).where("members > 1")
    found = grouped.join(sizes, "group_id").select(
        F.col("within").alias(within), F.col("name").alias(name), "group_id", "members")
    return named.join(found, [within, name])
