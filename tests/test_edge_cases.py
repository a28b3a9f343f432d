"""Hand-made rows for the rules with sharp edges: labels, tiers, gifts, profit, master data."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from patronage.functions.tiers import half_open_tier, spend_tier
from patronage.operators import facts as fx
from patronage.operators import lifecycle as lc
from patronage.operators import masterdata as md

AS_OF = dt.date(2019, 6, 30)


def _days(spark, rows):
    return spark.createDataFrame(rows, "customerid long, is_own int, sdate date")


# (own days before as_of, competitor days before as_of) -> new, retained, churned, mix, ever_own
LABEL_CASES = [
    ([0], [], (1, 1, 0, 1, 1)),
    ([0, 0], [], (1, 1, 0, 1, 1)),
    ([90, 0], [], (0, 1, 0, 1, 1)),
    ([91, 0], [], (1, 0, 0, 1, 1)),
    ([92, 1], [], (0, 1, 0, 1, 1)),
    ([90], [90], (0, 1, 0, 2, 1)),
    ([90], [91], (0, 1, 0, 1, 1)),
    ([91], [0], (0, 0, 1, 3, 1)),
    ([], [0], (0, 1, 0, 3, 0)),
    ([91], [], (0, 0, 1, 1, 1)),
    ([91], [91], (0, 0, 1, 2, 1)),
    ([], [91], (0, 0, 1, 3, 0)),
]


def test_daily_label_branches(spark):
    rows = []
    for cid, (own, comp, _) in enumerate(LABEL_CASES):
        rows += [(cid, 1, AS_OF - dt.timedelta(days=n)) for n in own]
        rows += [(cid, 0, AS_OF - dt.timedelta(days=n)) for n in comp]
    days = _days(spark, rows).distinct()
    labels = lc.label_daily(lc.purchase_state(days, ["customerid"]), ["customerid"], AS_OF)
    got = {r.customerid: (r.is_new, r.is_retained, r.is_churned, r.brand_mix, r.ever_own)
           for r in labels.collect()}
    assert got == {cid: case[2] for cid, case in enumerate(LABEL_CASES)}


def test_retained_rules_on_first_and_reactivation_days(spark):
    days = _days(spark, [(1, 1, AS_OF), (2, 1, AS_OF - dt.timedelta(days=120)), (2, 1, AS_OF)])
    state = lc.purchase_state(days, ["customerid"])
    expect = {"nightly": {1: 1, 2: 0}, "active": {1: 1, 2: 1}, "repeat": {1: 0, 2: 0}}
    for rule, want in expect.items():
        out = lc.label_daily(state, ["customerid"], AS_OF, retained=(rule, rule))
        assert {r.customerid: r.is_retained for r in out.collect()} == want


def test_tier_bands(spark):
    values = [Decimal("-5"), Decimal("9999.99"), Decimal("10000"), Decimal("10000.01"),
              Decimal("100000"), Decimal("100000.01"), Decimal("1000000"), None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v decimal(19,4)")
    out = df.select("i", spend_tier(F.col("v")).alias("t"), half_open_tier(F.col("v")).alias("h"))
    rows = sorted(out.collect())
    assert [r.t for r in rows] == [1, 1, 4, 2, 4, 3, 4, 4]
    assert [r.h for r in rows] == [1, 1, 2, 2, 3, 3, 4, None]


def test_trailing_tier_compares_against_three_times_the_cut(spark):
    df = spark.createDataFrame([(Decimal("30000"),), (Decimal("30000.03"),)], "v decimal(19,4)")
    assert [r.t for r in df.select(spend_tier(F.col("v"), 3).alias("t")).collect()] == [4, 2]


def test_gift_flags(spark):
    cases = [(0, 5, 1, 5, 1, 1), (1, 10, 1, 10, 1, 1), (5, 10, 1, 10, 1, 0),
             (5, 10, 10, 100, 0, 1), (10, 10, 1, 10, 0, 0), (10, 0, 1, 0, 0, 0)]
    df = spark.createDataFrame([(Decimal(a), q, f) for a, q, f, *_ in cases],
                               "amount decimal(19,4), qty long, factor int")
    out = df.select(
        (F.col("qty") * F.col("factor")).alias("converted"),
        fx.gift_flag_ingest(F.col("amount"), F.col("qty"), F.col("factor")).alias("ingest"),
        fx.gift_flag_product(F.col("amount"), F.col("qty") * F.col("factor")).alias("product"))
    assert [tuple(r) for r in out.collect()] == [c[3:] for c in cases]


def test_ledger_cost_and_profit(spark):
    ledger = spark.createDataFrame([
        (1, "s1", "L1", "B1", Decimal("6"), 1, 10, " 销售结算"),
        (2, "s1", "L1", "B1", Decimal("6"), 4, 2, " 销售结算"),
        (3, "s2", "L2", "B2", None, 1, 5, " 销售结算"),
        (4, "s3", "L3", "B3", Decimal("6"), 1, 5, "销售结算"),
    ], "ioid long, sourceid string, saledtlid string, batchid string, unitprice decimal(19,4),"
       " comefrom int, creditqty long, summary string")
    rows = spark.createDataFrame([(f"L{i}", "D1", "6000", "G", 1, Decimal("100")) for i in (1, 2, 3, 4)]
                                 + [("L5", "D2", "6000", "G", 1, Decimal("100"))],
                                 "saledtlid string, saleid string, source_code string, goodsid string,"
                                 " goodsqty long, l_money decimal(19,4)")
    docs = spark.createDataFrame([("D1", "6000", "C1", "2019-06-01 10:00:00"),
                                  ("D2", "6000", "C1", "2019-06-01")],
                                 "saleid string, source_code string, customerid string, cfr_date string")
    cost = {r.saledtlid: r.cost for r in fx.ledger_cost(ledger).collect()}
    assert cost == {"L1": Decimal("48.0000"), "L2": None}
    profit = {r.saledtlid: r.gross_profit for r in fx.gross_profit(rows, docs, ledger).collect()}
    assert profit == {"L1": Decimal("52.0000"), "L2": Decimal("100.0000"),
                      "L3": Decimal("100.0000"), "L4": Decimal("100.0000")}


def test_type_harmonisation(spark):
    # Made-up rule table and customers for the test.
    rules = spark.createDataFrame([(1000, "10", "商业")],
                                  "accountid long, source_customertype string, customertype string")
    customers = spark.createDataFrame([("1000", "7", " 10 "), ("1000", "8", "99"),
                                       ("1000", "9", None), ("s5000", "7", "1"), ("1000", "6", "")],
                                      "source_code string, customerid string, customertype string")
    got = {r.customerid + r.source_code: r.category
           for r in md.harmonise_types(customers, rules).collect()}
    assert got == {"71000": "商业", "81000": "其他", "91000": "", "7s5000": "", "61000": "其他"}


def test_city_ancestor(spark):
    areas = spark.createDataFrame([(18, 0, "P", None), (200, 18, "C", None),
                                   (2000, 200, "D", None), (20000, 2000, "T", None),
                                   (30000, 99999, "X", None)],
                                  "id int, pid int, name string, citycode int")
    got = {r.id: r.city_id for r in md.city_ancestor(areas).collect()}
    assert got == {18: 18, 200: 200, 2000: 200, 20000: 200, 30000: None}


def test_hierarchy_paths_with_missing_parent_and_cycle(spark):
    areas = spark.createDataFrame([(1, 0, "P"), (2, 1, "C"), (3, 2, "D"), (4, 3, "T"),
                                   (5, 77, "orphan"), (6, 7, "a"), (7, 6, "b")],
                                  "id int, pid int, name string")
    got = {r.id: (r.province_id, r.depth, r.path)
           for r in md.hierarchy_paths(areas, cut=lambda df: df.cache()).collect()}
    assert got[1] == (1, 1, "P")
    assert got[4] == (1, 4, "P/C/D/T")
    assert got[5] == (None, None, None)
    assert got[6] == (None, None, None) and got[7] == (None, None, None)


def test_marks_advance(spark):
    marks = spark.createDataFrame([("1000", "8"), ("2000", "8")], "source_code string, mark string")
    inc = spark.createDataFrame([("1000", "9"), ("1000", "10")], "source_code string, customerid string")
    got = {r.source_code: r.mark for r in md.advance_marks(marks, inc).collect()}
    assert got == {"1000": "10", "2000": "8"}


def test_increment_compares_digit_ids_as_numbers_and_text_ids_as_text(spark):
    rows = spark.createDataFrame([("1000", "9"), ("1000", "10"), ("3000", "KH000000000009"),
                                  ("3000", "KH000000000010")], "source_code string, customerid string")
    marks = spark.createDataFrame([("1000", "9"), ("3000", "KH000000000009")],
                                  "source_code string, mark string")
    got = sorted(tuple(r) for r in md.above_marks(rows, marks).collect())
    assert got == [("1000", "10"), ("3000", "KH000000000010")]


def test_master_ids_are_consecutive_in_id_order(spark, sf01):
    from patronage.plans import masterdata

    out = {r.customerid: r.pcd_id for r in masterdata.customer_crosswalk_build(spark, sf01).collect()}
    src = spark.read.parquet(f"{sf01}/src_customers.parquet").collect()
    xref = spark.read.parquet(f"{sf01}/customer_xref.parquet").collect()
    known = {r.customerid for r in xref}
    new_ids = sorted({r.source_code + r.customerid for r in src
                      if r.source_code != "s5000" and r.source_code + r.customerid not in known})
    top = max(r.pcd_id for r in xref)
    assert out == {cid: top + i + 1 for i, cid in enumerate(new_ids)}
