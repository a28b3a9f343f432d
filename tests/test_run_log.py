"""Customer loads night after night, with stops at every write."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patronage.plans import masterdata
from patronage.sources import run_log

SCHEMA = ("id string, accountid long, source_code string, customerid string, customername string, customertype string, "
          "address string, contactname string, phone string, provincename string, cityname string")


def customers(spark, numbers: range, source: str = "6000"):
    """Made-up customers; every third has a type without a rule."""
    rows = [(f"{source}{i}", 6000, source, str(i), f"c{i}", "x" if i % 3 else "y", None, None, None, None, None) for i in numbers]
    return spark.createDataFrame([*rows, rows[0]] if rows else [], SCHEMA)


@pytest.fixture
def load(spark, tmp_path):
    rules = spark.createDataFrame([(6000, "x", "商业")], "accountid long, source_customertype string, customertype string")
    crosswalk = spark.createDataFrame([("60001", 500)], "customerid string, pcd_id long")
    return lambda arrived: masterdata.next_customer_increment(spark, arrived, rules, crosswalk, str(tmp_path))


def stored(spark, path):
    log = run_log.RunLog(spark, str(path))
    columns = {"customers": ["customerid", "run"], "rejected": ["customerid", "run"], "crosswalk": ["customerid", "pcd_id", "run"],
               "marks": ["source_code", "mark", "run"]}
    return {table: sorted(tuple(r) for r in log.read(table).select(*own).collect()) for table, own in columns.items()}


def test_each_night_starts_from_the_marks_of_the_last(spark, tmp_path, load):
    assert [r.id for r in load(customers(spark, range(1, 6))).orderBy("id").collect()] == ["60001", "60002", "60004", "60005"]
    assert [(r.run, r.id) for r in load(customers(spark, range(1, 12))).orderBy("id").collect()] == \
        [(2, "600010"), (2, "600011"), (2, "60007"), (2, "60008")]
    assert load(customers(spark, range(1, 12))).count() == 0
    tables = stored(spark, tmp_path)
    assert tables["rejected"] == [("3", 1), ("6", 2), ("9", 2)]
    # Master ids go on after the highest one in use, in id order, night by night.
    assert [r[:2] for r in sorted(tables["crosswalk"], key=lambda r: r[1])] == [
        ("60002", 501), ("60004", 502), ("60005", 503), ("600010", 504), ("600011", 505), ("60007", 506), ("60008", 507)]
    assert tables["marks"] == [("6000", "11", 2), ("6000", "11", 3), ("6000", "5", 1)]


@pytest.mark.parametrize("writes", range(5))
def test_a_night_stopped_at_any_write_can_be_repeated(spark, tmp_path, load, monkeypatch, writes):
    load(customers(spark, range(1, 6)))
    before = stored(spark, tmp_path)
    left = [writes]

    def stop_after(real):
        def call(*args):
            if not left[0]:
                raise OSError("stopped")
            left[0] -= 1
            return real(*args)
        return call

    with monkeypatch.context() as patched:
        patched.setattr(run_log.RunLog, "write", stop_after(run_log.RunLog.write))
        patched.setattr(run_log.RunLog, "finish", stop_after(run_log.RunLog.finish))
        with pytest.raises(OSError):
            load(customers(spark, range(1, 20)))
    assert stored(spark, tmp_path) == before
    load(customers(spark, range(1, 12)))
    found = stored(spark, tmp_path)
    assert sorted(int(r[0]) for r in found["customers"]) == [1, 2, 4, 5, 7, 8, 10, 11]
    assert len(found["crosswalk"]) == 7 and len({r[1] for r in found["crosswalk"]}) == 7


def test_master_ids_are_consecutive_over_many_partitions(spark):
    ids = spark.range(5000).select(F.concat(F.lit("c"), "id").alias("id"))
    found = masterdata.assign_master_ids(ids.unionByName(ids), 70).orderBy("id").collect()
    assert [r.pcd_id for r in found] == list(range(71, 5071))
