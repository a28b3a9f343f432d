"""Stored results after odd events: long ids, empty reruns, stopped loads, missed nights, tables in part files."""

from __future__ import annotations

import pytest

from patronage.operators import masterdata as md
from patronage.plans import masterdata
from patronage.sources import delimited, sinks, tables


def test_ids_of_any_length_compare_as_numbers(spark):
    rows = spark.createDataFrame([("6000", "1" + "0" * 40), ("6000", "9" * 40), ("6000", "0012")],
                                 "source_code string, customerid string")
    marks = spark.createDataFrame([("6000", "9" * 40)], "source_code string, mark string")
    assert [r.customerid for r in md.above_marks(rows, marks).collect()] == ["1" + "0" * 40]
    assert [r.mark for r in md.advance_marks(marks, rows).collect()] == ["1" + "0" * 40]


def test_empty_rerun_replaces_the_period(spark, tmp_path):
    path = str(tmp_path / "store")
    sinks.overwrite_period(spark.range(3), path, "day", "2019-01-01")
    sinks.overwrite_period(spark.range(2), path, "day", "2019-01-02")
    sinks.overwrite_period(spark.range(0), path, "day", "2019-01-01")
    assert spark.read.parquet(path).count() == 2


def test_streamed_table_may_be_a_folder(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/cdc_log.parquet").repartition(3).write.parquet(str(tmp_path / "cdc_log.parquet"))
    stream = tables.read_table_stream(spark, str(tmp_path), "cdc_log")
    query = (stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == tables.read_table(spark, sf001, "cdc_log").count()


def test_crosswalk_catches_up_after_a_stop(spark, sf001, tmp_path):
    marks = spark.createDataFrame([], "source_code string, mark string")
    masterdata.customer_increment_load(spark, sf001, marks, str(tmp_path / "whole"))
    whole = spark.read.parquet(str(tmp_path / "whole/crosswalk"))
    # A load that stopped after its customers were stored.
    spark.read.parquet(str(tmp_path / "whole/customers")).write.parquet(str(tmp_path / "stopped/customers"))
    masterdata.customer_increment_load(spark, sf001, marks, str(tmp_path / "stopped"))
    assert spark.read.parquet(str(tmp_path / "stopped/crosswalk")).count() == whole.count() > 0


def nightly_state_schema(spark, folder):
    from patronage.plans import lifecycle
    return lifecycle.purchase_state_as_of(spark, folder).schema


@pytest.mark.parametrize("separator", ["-", "]", "^", "\\", ","])
def test_any_separator_splits_only_at_itself(spark, separator):
    lines = spark.createDataFrame([(f"a/b{separator}c",)], "value string")
    assert [tuple(r) for r in delimited.parse_delimited(lines, [("x", "string"), ("y", "string")], separator).collect()] \
        == [("a/b", "c")]
