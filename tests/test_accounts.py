"""Reports that account for every row: places by source account, the sale load and lots."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from patronage.operators.masterdata import mark_disagreements
from patronage.plans import facts, masterdata


def differing(rows: list[tuple]) -> list[int]:
    """For (master id, account, value) rows: whether another account of the id has another value."""
    groups = defaultdict(set)
    for master, account, value in rows:
        if None not in (master, account, value):
            groups[master].add((account, value))
    return [int(None not in (account, value) and any(a != account and v != value for a, v in groups.get(master, ())))
            for master, account, value in rows]


def test_disagreements_equal_a_comparison_of_all_rows(spark, odd, sf01):
    for folder in (odd, sf01):
        found = masterdata.customer_geography_by_source(spark, folder).collect()
        assert len(found) == masterdata.customer_geography(spark, folder).count()
        for column in ("provincename", "cityname"):
            marks = [r[column.removesuffix("name") + "_differs"] for r in found]
            assert marks == differing([(r.pcd_id, r.accountid, r[column]) for r in found])
            assert sum(marks) != 1


def test_disagreements_of_made_up_rows(spark):
    rows = [(1, 1, "a"), (1, 1, "c"), (1, 2, "b"), (2, 1, "a"), (2, 2, "a"), (2, 2, None), (3, 1, "a"), (3, 1, "b"),
            (None, 1, "a"), (None, 2, "b"), (4, None, "a"), (4, 2, "b"), (5, 1, "b"), (5, 2, "a"), (5, 2, "b"), (5, 2, "c")]
    frame = spark.createDataFrame(rows, "pcd_id long, accountid long, cityname string").coalesce(1)
    found = mark_disagreements(frame, ["cityname"]).collect()
    assert [r.city_differs for r in found] == differing([tuple(r)[:3] for r in found])
    assert len(found) == len(rows)


def test_the_load_account_adds_up(spark, odd):
    account = facts.sales_load_reconciliation(spark, odd).collect()
    lines = spark.read.parquet(f"{odd}/erp_sale_rows.parquet").where("source_code IN ('6000', '3000')")
    assert sum(r.line_count for r in account) == lines.count()
    for source in ("6000", "3000"):
        loaded = sum(r.line_count for r in account if r.source_code == source and r.sale_month == "201906"
                     and r.outcome in ("loaded", "no_customer"))
        assert loaded == facts.sales_fact_load(spark, odd, "2019-06", source).count()


def test_every_lot_line_counts_once(spark, odd):
    rates = facts.lot_collection_rates(spark, odd).agg(*[F.sum(c) for c in ("bought_qty", "paid_qty")]).first()
    lines = facts.purchase_settlement(spark, odd).agg(F.sum("goodsqty"), F.sum("sumpayqty")).first()
    assert tuple(rates) == tuple(lines)
