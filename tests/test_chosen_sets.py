"""Chosen cube sets: the same sums as grouping the joined sale lines once per set."""

from __future__ import annotations

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from patronage.operators.cube import build_chosen_sets
from patronage.plans import cubes


def test_each_set_equals_a_grouping_of_the_star(spark, sf01, odd):
    for folder in (sf01, odd):
        star = cubes.star_join_sales(spark, folder).cache()
        found = cubes.sales_cube_chosen_sets(spark, folder).cache()
        total = star.count()
        for chosen in cubes.REPORT_SETS:
            columns = [d for d in cubes.CUBE_DIMENSIONS if d in chosen]
            own = found.where(F.col("dims") == ",".join(columns))
            expected = star.groupBy(*columns).agg(F.count("*"), F.sum("productnumber"), F.sum("amount"))
            assert rows_of(own.select(*columns, "row_count", "quantity", "amount").collect()) == rows_of(expected.collect())
            assert own.agg(F.sum("row_count")).first()[0] == total
            others = [d for d in cubes.CUBE_DIMENSIONS if d not in columns]
            assert own.where(F.coalesce(*[F.col(d).cast("string") for d in others]).isNotNull()).count() == 0
        assert {r.dims for r in found.select("dims").distinct().collect()} == {
            ",".join(d for d in cubes.CUBE_DIMENSIONS if d in chosen) for chosen in cubes.REPORT_SETS}
        star.unpersist()
        found.unpersist()


def test_sets_are_summed_from_the_smallest_table_kept(spark):
    """Only the widest set reads the input; the others read sums, whatever the order they are listed in."""
    read = []
    rows = [(a, b, c, 1, 2, 1.0) for a in "xyz" for b in range(4) for c in (None, 1)]
    measured = spark.createDataFrame(rows, "a string, b int, c int, row_count long, quantity long, amount double")

    def stage(table):
        read.append(tuple(table.columns[:-3]))
        return spark.createDataFrame(table.collect(), table.schema)

    kinds = {"a": "string", "b": "int", "c": "int", "unused": "string"}
    found = build_chosen_sets(measured, kinds, [["a"], ["b", "a"], [], ["c"], ["a", "b"]], stage)
    assert read == [("a", "b", "c"), ("a", "b"), ("a",), ("c",)]
    assert sorted((r.dims, r.row_count) for r in found.groupBy("dims").agg(F.sum("row_count").alias("row_count")).collect()) == \
        [("", 24), ("a", 24), ("a,b", 24), ("c", 24)]
    assert build_chosen_sets(measured.limit(0), kinds, [[]], stage).count() == 0
    with pytest.raises(ValueError, match="nowhere"):
        build_chosen_sets(measured, kinds, [["nowhere"]], stage)


def test_refreshed_segments_merge_into_the_same_buckets(spark, sf001, tmp_path):
    """Stored sums of a wrong snapshot range are replaced; merging them reads no sale line."""
    path = str(tmp_path / "segments")
    whole = rows_of(cubes.cube_segment_merge(spark, sf001).where("gid = 127").collect())
    stored = cubes.refresh_segments(spark, sf001, path)
    spoiled = spark.read.parquet(path).where("segment_start BETWEEN '2019-05-25' AND '2019-06-25'")
    assert spoiled.count()
    spoiled.withColumn("row_count", F.lit(1000).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("segment_start").parquet(path)
    cubes.refresh_segments(spark, sf001, path, start="2019-05-31", end="2019-06-26")
    merged = cubes.merge_segments(spark, spark.read.parquet(path).select(*stored.columns))
    assert rows_of(merged.where("gid = 127").select(*cubes.cube_segment_merge(spark, sf001).columns).collect()) == whole
    assert all("sale_fact" not in name for name in merged.inputFiles())
