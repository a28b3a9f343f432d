"""Properties that tie the jobs together, checked on the small table folders."""

import datetime as dt

from pyspark.sql import functions as F

from patronage.operators import cube as cb
from patronage.operators import lifecycle as lc
from patronage.plans import cubes, lifecycle

DAY = dt.timedelta(days=1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: tuple((v is None, str(v)) for v in row))


def test_backfill_equals_daily_labels_each_day(spark, sf01):
    for scope in ("group", "account"):
        back = lifecycle.history_backfill_labels(spark, sf01, "2019-06-27", "2019-06-30", scope)
        for offset in range(4):
            day = dt.date(2019, 6, 27) + offset * DAY
            daily = lifecycle.daily_labels(spark, sf01, day, scope)
            assert _rows(back.where(F.col("as_of") == F.lit(day))) == _rows(daily)


def test_backfill_with_start_after_end_is_empty(spark, sf001):
    assert lifecycle.history_backfill_labels(spark, sf001, "2019-07-01", "2019-06-30").count() == 0


def test_month_series_equals_single_months(spark, sf01):
    keys = ["customerid"]
    days = lifecycle.purchase_days_of(spark, sf01, keys)
    series = lc.label_month_series(days, keys, "2019-04", "2019-06")
    for month in ("2019-04", "2019-05", "2019-06"):
        single = lc.label_monthly(days, keys, month)
        first = dt.date(int(month[:4]), int(month[5:]), 1)
        assert _rows(series.where(F.col("month") == F.lit(first))) == _rows(single)


def test_monthly_flags_are_exclusive(spark, sf01):
    labels = lifecycle.monthly_labels_rollup(spark, sf01, scope="account")
    assert labels.where(F.col("is_new") + F.col("is_retained") + F.col("is_churned") != 1).count() == 0


def test_dimension_has_one_row_per_key(spark, sf01):
    for scope in ("group", "account"):
        dim = lifecycle.daily_customer_dimension(spark, sf01, scope=scope)
        keys = lc.scope_keys(scope)
        assert dim.count() == dim.select(*keys).distinct().count()


def test_every_cuboid_totals_the_star(spark, sf001):
    star = cubes.star_join_sales(spark, sf001)
    total = star.count()
    cube = cubes.sales_cube_daily(spark, sf001)
    per_gid = {r.gid: r.n for r in cube.groupBy("gid").agg(F.sum("row_count").alias("n")).collect()}
    assert len(per_gid) == 128
    assert set(per_gid.values()) == {total}


def test_segments_sum_to_the_full_cube(spark, sf001):
    full = cubes.sales_cube_daily(spark, sf001)
    bounds = ["2016-01-01", "2019-06-01", "2019-07-01", "2030-01-01"]
    segs = None
    for lo, hi in zip(bounds, bounds[1:]):
        seg = cubes.cube_refresh_range(spark, sf001, start=lo, end=hi).drop("segment_start",
                                                                             "segment_end")
        segs = seg if segs is None else segs.unionByName(seg)
    dims = [c for g in cb.DAILY_GROUPS for c in g]
    summed = segs.groupBy("gid", *dims).agg(F.sum("row_count").alias("row_count"),
                                            F.sum("quantity").alias("quantity"),
                                            F.sum("amount").alias("amount"))
    cols = ["gid", *dims, "row_count", "quantity", "amount"]
    assert _rows(summed.select(*cols)) == _rows(full.select(*cols))


def test_drill_through_matches_its_cell(spark, sf001):
    cell = {"pardate": "201906", "is_own": 1}
    lines = cubes.cube_drill_through(spark, sf001, cell=cell)
    cube = cubes.sales_cube_daily(spark, sf001)
    gid = sum(2 ** (6 - i) for i in (1, 3, 4, 5, 6))
    row = cube.where((F.col("gid") == gid) & (F.col("pardate") == "201906")
                     & (F.col("is_own") == 1)).collect()
    assert len(row) == 1 and row[0].row_count == lines.count()


def test_lattice_split_gives_the_same_cube(spark, sf001):
    from patronage.sources.tables import read_table

    snap = lifecycle.daily_customer_dimension(spark, sf001)
    dims = [c for g in cb.DAILY_GROUPS for c in g]
    measured = cb.summed_star(read_table(spark, sf001, "sale_fact"), snap,
                              read_table(spark, sf001, "goods"), ["customerid"], dims)
    plain = cb.build_cube(measured, cb.DAILY_GROUPS)
    split = cb.build_cube(measured, cb.DAILY_GROUPS, split=(6, 0, 1))
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_account_scope_equals_group_scope_on_a_composite_key(spark, sf01, tmp_path):
    """Per-account rows are independent: the account scope is the group scope over (customer, account)."""
    folder = str(tmp_path / "composite")
    sales = spark.read.parquet(f"{sf01}/sale_fact.parquet")
    composite = sales.withColumn("customerid", F.col("customerid") * 100000 + F.col("accountid"))
    composite.write.parquet(f"{folder}/sale_fact.parquet")
    spark.read.parquet(f"{sf01}/goods.parquet").write.parquet(f"{folder}/goods.parquet")
    jobs = [lifecycle.purchase_state_as_of, lifecycle.daily_labels,
            lifecycle.monthly_labels_rollup, lifecycle.monthly_tiers, lifecycle.newcomer_tiers,
            lifecycle.history_monthly_labels, lifecycle.history_tiers, lifecycle.brand_pairing]
    for job in jobs:
        account = job(spark, sf01, scope="account").withColumn(
            "customerid", F.col("customerid") * 100000 + F.col("accountid")).drop("accountid")
        group = job(spark, folder, scope="group").drop("accountid")
        assert _rows(account.select(*group.columns)) == _rows(group), job.__name__


def test_tier_carry_forward_against_a_month_by_month_loop(spark, sf001):
    """The window form equals carrying each churned customer's tier forward month by month."""
    import duckdb

    con = duckdb.connect()
    for t in ("sale_fact", "goods"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")

    def month_rows(first: dt.date, last: dt.date):
        return con.execute(f"""
            WITH days AS (
              SELECT DISTINCT s.customerid, g.is_own, s.sdate FROM sale_fact s
              JOIN goods g ON g.goodsid = s.goodsid WHERE s.sdate <= DATE '{last}'),
            own AS (SELECT customerid, sdate, lag(sdate) OVER (PARTITION BY customerid ORDER BY sdate) AS prev
                    FROM days WHERE is_own = 1),
            newk AS (SELECT DISTINCT customerid FROM own WHERE sdate >= DATE '{first}'
                     AND (prev IS NULL OR date_diff('day', prev, sdate) > 90)),
            lastd AS (SELECT customerid, max(sdate) FILTER (WHERE is_own = 1) AS o,
                             max(sdate) FILTER (WHERE is_own = 0) AS c FROM days GROUP BY customerid),
            sales AS (SELECT s.customerid, s.sdate, s.amount FROM sale_fact s
                      JOIN goods g ON g.goodsid = s.goodsid
                      WHERE s.sdate BETWEEN DATE '{last}' - INTERVAL 90 DAY AND DATE '{last}')
            SELECT l.customerid,
                   CASE WHEN n.customerid IS NOT NULL THEN 'new'
                        WHEN (l.o IS NOT NULL AND date_diff('day', l.o, DATE '{last}') > 90)
                          OR (l.o IS NULL AND date_diff('day', l.c, DATE '{last}') > 90) THEN 'churned'
                        ELSE 'retained' END,
                   (SELECT sum(amount) FROM sales x WHERE x.customerid = l.customerid),
                   (SELECT count(*) FROM sales x WHERE x.customerid = l.customerid),
                   (SELECT sum(amount) FROM sales x WHERE x.customerid = l.customerid AND x.sdate >= DATE '{first}'),
                   (SELECT count(*) FROM sales x WHERE x.customerid = l.customerid AND x.sdate >= DATE '{first}')
            FROM lastd l LEFT JOIN newk n ON n.customerid = l.customerid""").fetchall()

    def band(total, divisor):
        if total is None:
            return 4
        v = total / divisor
        if v < 10000:
            return 1
        if 10000 < v < 100000:
            return 2
        if 100000 < v < 1000000:
            return 3
        return 4

    carried: dict = {}
    month = dt.date(2017, 1, 1)
    target = dt.date(2019, 5, 1)
    while month <= target:
        nxt = dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)
        tiers = {}
        for cid, label, win, win_n, mon, mon_n in month_rows(month, nxt - DAY):
            if label == "new" and mon_n:
                tiers[cid] = band(mon, 1)
            elif label == "retained" and win_n:
                tiers[cid] = band(win, 3)
            elif label == "churned" and cid in carried:
                tiers[cid] = carried[cid]
        carried = tiers
        month = nxt
    got = {r.customerid: r.spend_tier for r in lifecycle.tier_carry_forward(spark, sf001, "2019-05").collect()}
    assert got == carried


def test_tier_series_equals_each_months_tier_run(spark, sf01):
    for scope in ("group", "account"):
        series = lifecycle.tier_history_series(spark, sf01, "2019-03", "2019-05", scope)
        for month, effective in (("2019-03", dt.date(2019, 4, 1)), ("2019-04", dt.date(2019, 5, 1)),
                                 ("2019-05", dt.date(2019, 6, 1))):
            single = lifecycle.monthly_tiers(spark, sf01, month, scope)
            assert _rows(series.where(F.col("month") == F.lit(effective))) == _rows(single)


def test_buckets_of_each_size_sum_to_the_full_cube(spark, sf001):
    merged = cubes.cube_segment_merge(spark, sf001)
    full = cubes.sales_cube_daily(spark, sf001)
    dims = [c for g in cb.DAILY_GROUPS for c in g]
    cols = ["gid", *dims, "row_count", "quantity", "amount"]
    for size in (7, 28):
        part = merged.where(F.col("bucket_days") == size)
        assert part.where(F.datediff("bucket_start", F.lit(dt.date(2016, 10, 1))) % size != 0).count() == 0
        summed = part.groupBy("gid", *dims).agg(F.sum("row_count").alias("row_count"),
                                                F.sum("quantity").alias("quantity"),
                                                F.sum("amount").alias("amount"))
        assert _rows(summed.select(*cols)) == _rows(full.select(*cols))


def test_winback_candidates_are_churned_competitor_buyers(spark, sf01):
    from patronage.plans import analytics

    out = analytics.winback_candidates(spark, sf01)
    labels = lifecycle.daily_labels(spark, sf01)
    lost = {r.customerid for r in labels.where("is_churned = 1 and brand_mix = 3 and ever_own = 1")
            .collect()}
    got = {r.customerid: r for r in out.collect()}
    assert set(got) == lost
    state = {(r.customerid, r.is_own): r for r in lifecycle.purchase_state_as_of(spark, sf01).collect()}
    for cid, row in got.items():
        assert row.last_own_date == state[(cid, 1)].last_date
        assert row.competitor_lines > 0
