"""Steps that multiply rows do it last, after the rows were shuffled and grouped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from patronage.operators import cube as cb
from patronage.operators import dimensions as dims
from patronage.operators import lifecycle as lc


def test_a_day_series_is_expanded_after_all_grouping(spark, capsys):
    days = spark.sql("SELECT id % 5 AS customerid, int(id % 2) AS is_own, date_add(DATE'2019-01-01', int(id)) AS sdate "
                     "FROM range(40)")
    labels = lc.backfill_labels(days, ["customerid"], "2019-01-01", "2019-02-28")
    labels.explain()
    assert "Aggregate" not in capsys.readouterr().out
    for day in ("2019-01-03", "2019-02-28"):
        state = lc.purchase_state(days.where(F.col("sdate") <= day), ["customerid"])
        alone = lc.label_daily(state, ["customerid"], day).collect()
        assert alone and sorted(alone) == sorted(labels.where(F.col("as_of") == day).collect())


def test_dimensions_of_a_day_series_shuffle_no_row_per_day(spark, capsys):
    days = spark.sql("SELECT id % 5 AS customerid, int(id % 2) AS is_own, date_add(DATE'2019-01-01', int(id)) AS sdate "
                     "FROM range(40)")
    spans = lc.side_spans(days, ["customerid"], dt.date(2019, 1, 1), dt.date(2019, 2, 28))
    tiers = spark.sql("SELECT id AS customerid, int(side) AS is_own, int(id + side) AS spend_tier, month FROM range(4) "
                      "CROSS JOIN (SELECT explode(array(0, 1)) AS side) CROSS JOIN (SELECT explode(array(DATE'2019-01-01', DATE'2019-02-01')) AS month)")
    info = spark.sql("SELECT id, 'name' AS customname, 'type' AS customtype, 'street' AS address, 'contact' AS contactname, "
                     "'1' AS phone, 'province' AS provincename, 'city' AS cityname FROM range(3)")
    series = dims.daily_dimensions(spans, tiers, info, ["customerid"])
    series.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate") < plan.index("Exchange")
    labels = lc.backfill_labels(days, ["customerid"], "2019-01-01", "2019-02-28").withColumn("month", F.trunc("as_of", "MM"))
    alone = dims.customer_dimension(labels, tiers, info, ["customerid", "month"])
    assert series.columns == alone.columns and alone.count() > 200
    assert sorted(map(str, series.collect())) == sorted(map(str, alone.collect()))


def test_a_cube_with_a_segment_shuffles_rows_before_it_multiplies_them(spark, capsys):
    measured = spark.sql("SELECT id % 3 AS part, id % 2 AS a, id % 5 AS b, 1L AS row_count, id AS quantity, "
                         "cast(id AS decimal(12,2)) AS amount FROM range(60)")
    cube = cb.build_cube(measured, [["a"], ["b"]], fixed=["part"])
    cube.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate") < plan.index("Exchange")
    assert {(r.gid, r.n) for r in cube.groupBy("gid").agg(F.count("*").alias("n")).collect()} == {(0, 30), (1, 6), (2, 15), (3, 3)}
    assert {r.total for r in cube.groupBy("gid").agg(F.sum("quantity").alias("total")).collect()} == {1770}


def test_further_splits_of_a_cube_with_a_segment_need_no_shuffle(spark, capsys):
    measured = spark.sql("SELECT id % 3 AS part, nullif(id % 2, 1) AS a, nullif(id % 5, 2) AS b, id % 4 AS c, 1L AS row_count, "
                         "nullif(id, 7) AS quantity, cast(id AS decimal(12,2)) AS amount FROM range(90)")
    groups = [["a"], ["b", "c"]]
    plain = cb.build_cube(measured, groups, fixed=["part"])
    for summed in (False, True):
        cube = cb.build_cube(measured, groups, fixed=["part"], split=(0, 1), summed=summed)
        cube.explain()
        plan = capsys.readouterr().out
        assert cube.dtypes == plain.dtypes
        assert sorted(map(str, cube.collect())) == sorted(map(str, plain.collect()))
    # One for the sets with "a", one for those with only "b" and "c", and two for the one without any.
    assert plan.count("Exchange hashpartitioning") == 4
    assert cb.build_cube(measured.limit(0), groups, fixed=["part"], split=(0, 1), summed=True).isEmpty()


def test_a_cube_without_a_segment_lets_spark_join_tiny_partitions(spark, capsys):
    measured = spark.sql("SELECT id % 2 AS a, id % 5 AS b, 1L AS row_count, id AS quantity, cast(id AS decimal(12,2)) AS amount FROM range(60)")
    cube = cb.build_cube(measured, [["a"], ["b"]], split=(1,))
    cube.explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_COL" in plan and "REPARTITION_BY_NUM" not in plan
    assert {(r.gid, r.n) for r in cube.groupBy("gid").agg(F.count("*").alias("n")).collect()} == {(0, 10), (1, 2), (2, 5), (3, 1)}


def test_lines_of_one_product_class_are_summed_before_customers_are_joined(spark):
    sales = spark.sql("SELECT 1L AS customerid, id AS goodsid, '201901' AS pardate, 2L AS productnumber, "
                      "cast(id AS decimal(19,4)) AS amount FROM range(6)")
    goods = spark.sql("SELECT id AS goodsid, 'class' AS classname, int(id % 2) AS is_own FROM range(4)")
    sums = cb.sale_sums(sales, goods, ["customerid"], ["pardate", "classname", "is_own", "spend_tier"])
    assert sorted((r.is_own, r.row_count, r.quantity, int(r.amount)) for r in sums.collect()) == [(0, 2, 4, 2), (1, 2, 4, 4)]
    snapshot = spark.sql("SELECT 1L AS customerid, 3 AS spend_tier")
    assert [tuple(r)[:2] for r in cb.labelled_sums(sums, snapshot, ["customerid"], ["spend_tier"]).collect()] == [(3, 4)]
