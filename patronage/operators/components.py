"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of an edge table.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats and
    loops do not matter. Returns ``node, component`` for every node that has
    an edge to another one, except each component's smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Both are a
    minimum per node (combined before the shuffle) joined back to the edges,
    so no task ever holds a node's whole neighbourhood; the number of passes
    grows with the logarithm of the graph's diameter. The joins are merge joins:
    stored edges compress so well that by the size of their files Spark would
    send millions of nodes through the driver as a broadcast.
    """
    spark = edges.sparkSession
    current = stage_table(spark, edges.where("a <> b").select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "edges")
    seen = _state(current)
    while seen[0]:
        both = current.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            current.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(nearest.hint("merge"), "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(least.hint("merge"), "hi")
                 .select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")),
                                           F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
                 .select("e.hi", "e.lo").where("hi <> lo").distinct())
        current = stage_table(spark, small, "edges")
        before, seen = seen, _state(current)
        if seen == before:
            break
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
    return int(row[0]), int(row[1] or 0)
