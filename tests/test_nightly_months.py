"""Month labels and tiers of the nightly job, which reads no purchase history."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from patronage.operators import lifecycle as lc


def test_states_of_several_dates_come_from_one_pass(spark):
    days = spark.sql("SELECT id % 4 AS customerid, int(id % 3 > 0) AS is_own, date_add(DATE'2019-01-01', int(id * id % 300)) AS sdate "
                     "FROM range(60)").distinct()
    dates = [dt.date(2019, 5, 31), dt.date(2019, 6, 29)]
    states = lc.purchase_state(days, ["customerid"], dates=dates)
    for date in dates:
        alone = lc.purchase_state(days.where(F.col("sdate") <= F.lit(date)), ["customerid"])
        assert rows_of(states.where(F.col("as_of") == F.lit(date)).select(*alone.columns).collect()) == rows_of(alone.collect())
