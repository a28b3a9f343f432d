"""The historical replay: each period equals its single job, and only the range is replaced."""

from __future__ import annotations
from pyspark.sql import functions as F
from patronage.sources import sinks


def test_a_replaced_range_drops_periods_that_have_no_rows_now(spark, tmp_path):
    path = str(tmp_path / "days")
    days = spark.sql("SELECT id, date_add(DATE'2019-01-01', int(id)) AS day FROM range(6)")
    assert sinks.replace_range(days, path, "day", "2019-01-01", "2019-01-06").count() == 6
    fewer = days.where("id IN (2, 5)").withColumn("id", F.col("id") + 100)
    assert sinks.replace_range(fewer.where("id < 105"), path, "day", "2019-01-02", "2019-01-04").count() == 1
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 4, 5, 102]
    assert sinks.replace_range(days.limit(0), path, "day", "2019-01-01", "2019-01-31").count() == 0
