-- Per-subsidiary sales cube over the June 2019 monthly snapshot (through
-- 06-30): monthly labels per customer and account from the daily labels of
-- every day, June's tiers in force, all 128 combinations of the groups.
WITH days AS (
  SELECT DISTINCT s.customerid, s.accountid, g.is_own, s.sdate
  FROM sale_fact s JOIN goods g ON g.goodsid = s.goodsid WHERE s.sdate <= DATE '2019-06-30'
), cal AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2019-06-01', DATE '2019-07-01', INTERVAL 1 DAY) t(d)
), st AS (
  SELECT c.day, d.customerid, d.accountid,
         max(d.sdate) FILTER (WHERE d.is_own = 1) AS o_last,
         max(d.sdate, 2) FILTER (WHERE d.is_own = 1) AS o_top2,
         max(d.sdate) FILTER (WHERE d.is_own = 0) AS c_last
  FROM cal c JOIN days d ON d.sdate <= c.day GROUP BY c.day, d.customerid, d.accountid
), daily AS (
  SELECT day, customerid, accountid,
         CASE WHEN o_last = day AND (len(o_top2) = 1 OR date_diff('day', o_top2[2], o_last) > 90)
              THEN 1 ELSE 0 END AS is_new,
         CASE WHEN o_last IS NOT NULL AND date_diff('day', o_last, day) > 90 THEN 1
              WHEN o_last IS NULL AND date_diff('day', c_last, day) > 90 THEN 1 ELSE 0 END AS is_churned,
         CASE WHEN o_last IS NOT NULL AND date_diff('day', o_last, day) <= 90
                   THEN CASE WHEN c_last IS NOT NULL AND date_diff('day', c_last, day) <= 90 THEN 2 ELSE 1 END
              WHEN o_last IS NOT NULL
                   THEN CASE WHEN c_last IS NULL THEN 1 WHEN date_diff('day', c_last, day) <= 90 THEN 3 ELSE 2 END
              ELSE 3 END AS brand_mix,
         CASE WHEN o_last IS NULL THEN 0 ELSE 1 END AS ever_own
  FROM st
), was_new AS (SELECT DISTINCT customerid, accountid FROM daily WHERE is_new = 1),
labels AS (
  SELECT d.customerid, d.accountid,
         CASE WHEN n.customerid IS NOT NULL THEN 1 ELSE 0 END AS is_new,
         CASE WHEN n.customerid IS NULL AND d.is_churned = 0 THEN 1 ELSE 0 END AS is_retained,
         CASE WHEN n.customerid IS NULL AND d.is_churned = 1 THEN 1 ELSE 0 END AS is_churned,
         d.brand_mix, d.ever_own
  FROM daily d LEFT JOIN was_new n ON n.customerid = d.customerid AND n.accountid = d.accountid
  WHERE d.day = DATE '2019-06-30'
), may_days AS (SELECT * FROM days WHERE sdate <= DATE '2019-05-31'),
own_days AS (
  SELECT customerid, accountid, sdate,
         lag(sdate) OVER (PARTITION BY customerid, accountid ORDER BY sdate) AS prev
  FROM may_days WHERE is_own = 1
), may_new AS (
  SELECT DISTINCT customerid, accountid FROM own_days
  WHERE sdate >= DATE '2019-05-01' AND (prev IS NULL OR date_diff('day', prev, sdate) > 90)
), may_latest AS (
  SELECT customerid, accountid, max(sdate) FILTER (WHERE is_own = 1) AS o_last,
         max(sdate) FILTER (WHERE is_own = 0) AS c_last
  FROM may_days GROUP BY customerid, accountid
), may_labels AS (
  SELECT l.customerid, l.accountid,
         CASE WHEN n.customerid IS NOT NULL THEN 'new'
              WHEN l.o_last IS NOT NULL AND date_diff('day', l.o_last, DATE '2019-05-31') > 90 THEN 'churned'
              WHEN l.o_last IS NULL AND date_diff('day', l.c_last, DATE '2019-05-31') > 90 THEN 'churned'
              ELSE 'retained' END AS label,
         CASE WHEN l.o_last IS NULL THEN 0 ELSE 1 END AS ever_own
  FROM may_latest l LEFT JOIN may_new n ON n.customerid = l.customerid AND n.accountid = l.accountid
), sales AS (
  SELECT s.customerid, s.accountid, g.is_own, s.sdate, s.amount
  FROM sale_fact s JOIN goods g ON g.goodsid = s.goodsid WHERE s.sdate <= DATE '2019-06-30'
), win AS (
  SELECT customerid, accountid, is_own, sum(amount) AS total FROM sales
  WHERE sdate BETWEEN DATE '2019-03-02' AND DATE '2019-05-31' GROUP BY 1, 2, 3
), mon AS (
  SELECT customerid, accountid, is_own, sum(amount) AS total FROM sales
  WHERE sdate BETWEEN DATE '2019-05-01' AND DATE '2019-05-31' GROUP BY 1, 2, 3
), firsts AS (SELECT customerid, accountid, is_own, min(sdate) AS first_day FROM sales GROUP BY 1, 2, 3),
newcomers AS (
  SELECT s.customerid, s.accountid, s.is_own, sum(s.amount) AS total FROM sales s
  JOIN firsts f ON f.customerid = s.customerid AND f.accountid = s.accountid AND f.is_own = s.is_own
       AND f.first_day = s.sdate
  WHERE f.first_day >= DATE '2019-06-01' GROUP BY 1, 2, 3
), tiers AS (
  SELECT l.customerid, l.accountid, w.is_own,
         CASE WHEN w.total / 3 < 10000 THEN 1 WHEN w.total / 3 > 10000 AND w.total / 3 < 100000 THEN 2
              WHEN w.total / 3 > 100000 AND w.total / 3 < 1000000 THEN 3 ELSE 4 END AS tier
  FROM may_labels l JOIN win w ON w.customerid = l.customerid AND w.accountid = l.accountid
  WHERE l.label = 'retained'
  UNION ALL
  SELECT l.customerid, l.accountid, m.is_own,
         CASE WHEN m.total < 10000 THEN 1 WHEN m.total > 10000 AND m.total < 100000 THEN 2
              WHEN m.total > 100000 AND m.total < 1000000 THEN 3 ELSE 4 END
  FROM may_labels l JOIN mon m ON m.customerid = l.customerid AND m.accountid = l.accountid
  WHERE l.label = 'new'
  UNION ALL
  SELECT customerid, accountid, ever_own, 0 FROM may_labels WHERE label = 'churned'
  UNION ALL
  SELECT customerid, accountid, is_own,
         CASE WHEN total < 10000 THEN 1 WHEN total > 10000 AND total < 100000 THEN 2
              WHEN total > 100000 AND total < 1000000 THEN 3 ELSE 4 END
  FROM newcomers
), snapshot AS (
  SELECT l.customerid, l.accountid, l.is_new, l.is_retained, l.is_churned, l.brand_mix,
         CASE WHEN l.is_churned = 1 THEN 0 ELSE t.tier END AS spend_tier
  FROM labels l JOIN tiers t ON t.customerid = l.customerid AND t.accountid = l.accountid
       AND t.is_own = l.ever_own
), star AS (
  SELECT s.accountid, s.pardate, g.classname, g.is_own, n.is_new, n.is_retained, n.is_churned,
         n.brand_mix, n.spend_tier, s.productnumber, s.amount
  FROM sale_fact s JOIN snapshot n ON n.customerid = s.customerid AND n.accountid = s.accountid
  JOIN goods g ON g.goodsid = s.goodsid
)
SELECT CAST(GROUPING(accountid, pardate, classname, is_own, is_new, brand_mix, spend_tier) AS INTEGER) AS gid, accountid, pardate, classname, is_own, is_new, is_retained, is_churned, brand_mix, spend_tier,
       count(*) AS row_count, CAST(sum(productnumber) AS BIGINT) AS quantity,
       CAST(sum(amount) AS DECIMAL(38,4)) AS amount
FROM star
GROUP BY GROUPING SETS (
  (),
  (accountid),
  (pardate),
  (classname),
  (is_own),
  (is_new, is_retained, is_churned),
  (brand_mix),
  (spend_tier),
  (accountid, pardate),
  (accountid, classname),
  (accountid, is_own),
  (accountid, is_new, is_retained, is_churned),
  (accountid, brand_mix),
  (accountid, spend_tier),
  (pardate, classname),
  (pardate, is_own),
  (pardate, is_new, is_retained, is_churned),
  (pardate, brand_mix),
  (pardate, spend_tier),
  (classname, is_own),
  (classname, is_new, is_retained, is_churned),
  (classname, brand_mix),
  (classname, spend_tier),
  (is_own, is_new, is_retained, is_churned),
  (is_own, brand_mix),
  (is_own, spend_tier),
  (is_new, is_retained, is_churned, brand_mix),
  (is_new, is_retained, is_churned, spend_tier),
  (brand_mix, spend_tier),
  (accountid, pardate, classname),
  (accountid, pardate, is_own),
  (accountid, pardate, is_new, is_retained, is_churned),
  (accountid, pardate, brand_mix),
  (accountid, pardate, spend_tier),
  (accountid, classname, is_own),
  (accountid, classname, is_new, is_retained, is_churned),
  (accountid, classname, brand_mix),
  (accountid, classname, spend_tier),
  (accountid, is_own, is_new, is_retained, is_churned),
  (accountid, is_own, brand_mix),
  (accountid, is_own, spend_tier),
  (accountid, is_new, is_retained, is_churned, brand_mix),
  (accountid, is_new, is_retained, is_churned, spend_tier),
  (accountid, brand_mix, spend_tier),
  (pardate, classname, is_own),
  (pardate, classname, is_new, is_retained, is_churned),
  (pardate, classname, brand_mix),
  (pardate, classname, spend_tier),
  (pardate, is_own, is_new, is_retained, is_churned),
  (pardate, is_own, brand_mix),
  (pardate, is_own, spend_tier),
  (pardate, is_new, is_retained, is_churned, brand_mix),
  (pardate, is_new, is_retained, is_churned, spend_tier),
  (pardate, brand_mix, spend_tier),
  (classname, is_own, is_new, is_retained, is_churned),
  (classname, is_own, brand_mix),
  (classname, is_own, spend_tier),
  (classname, is_new, is_retained, is_churned, brand_mix),
  (classname, is_new, is_retained, is_churned, spend_tier),
  (classname, brand_mix, spend_tier),
  (is_own, is_new, is_retained, is_churned, brand_mix),
  (is_own, is_new, is_retained, is_churned, spend_tier),
  (is_own, brand_mix, spend_tier),
  (is_new, is_retained, is_churned, brand_mix, spend_tier),
  (accountid, pardate, classname, is_own),
  (accountid, pardate, classname, is_new, is_retained, is_churned),
  (accountid, pardate, classname, brand_mix),
  (accountid, pardate, classname, spend_tier),
  (accountid, pardate, is_own, is_new, is_retained, is_churned),
  (accountid, pardate, is_own, brand_mix),
  (accountid, pardate, is_own, spend_tier),
  (accountid, pardate, is_new, is_retained, is_churned, brand_mix),
  (accountid, pardate, is_new, is_retained, is_churned, spend_tier),
  (accountid, pardate, brand_mix, spend_tier),
  (accountid, classname, is_own, is_new, is_retained, is_churned),
  (accountid, classname, is_own, brand_mix),
  (accountid, classname, is_own, spend_tier),
  (accountid, classname, is_new, is_retained, is_churned, brand_mix),
  (accountid, classname, is_new, is_retained, is_churned, spend_tier),
  (accountid, classname, brand_mix, spend_tier),
  (accountid, is_own, is_new, is_retained, is_churned, brand_mix),
  (accountid, is_own, is_new, is_retained, is_churned, spend_tier),
  (accountid, is_own, brand_mix, spend_tier),
  (accountid, is_new, is_retained, is_churned, brand_mix, spend_tier),
  (pardate, classname, is_own, is_new, is_retained, is_churned),
  (pardate, classname, is_own, brand_mix),
  (pardate, classname, is_own, spend_tier),
  (pardate, classname, is_new, is_retained, is_churned, brand_mix),
  (pardate, classname, is_new, is_retained, is_churned, spend_tier),
  (pardate, classname, brand_mix, spend_tier),
  (pardate, is_own, is_new, is_retained, is_churned, brand_mix),
  (pardate, is_own, is_new, is_retained, is_churned, spend_tier),
  (pardate, is_own, brand_mix, spend_tier),
  (pardate, is_new, is_retained, is_churned, brand_mix, spend_tier),
  (classname, is_own, is_new, is_retained, is_churned, brand_mix),
  (classname, is_own, is_new, is_retained, is_churned, spend_tier),
  (classname, is_own, brand_mix, spend_tier),
  (classname, is_new, is_retained, is_churned, brand_mix, spend_tier),
  (is_own, is_new, is_retained, is_churned, brand_mix, spend_tier),
  (accountid, pardate, classname, is_own, is_new, is_retained, is_churned),
  (accountid, pardate, classname, is_own, brand_mix),
  (accountid, pardate, classname, is_own, spend_tier),
  (accountid, pardate, classname, is_new, is_retained, is_churned, brand_mix),
  (accountid, pardate, classname, is_new, is_retained, is_churned, spend_tier),
  (accountid, pardate, classname, brand_mix, spend_tier),
  (accountid, pardate, is_own, is_new, is_retained, is_churned, brand_mix),
  (accountid, pardate, is_own, is_new, is_retained, is_churned, spend_tier),
  (accountid, pardate, is_own, brand_mix, spend_tier),
  (accountid, pardate, is_new, is_retained, is_churned, brand_mix, spend_tier),
  (accountid, classname, is_own, is_new, is_retained, is_churned, brand_mix),
  (accountid, classname, is_own, is_new, is_retained, is_churned, spend_tier),
  (accountid, classname, is_own, brand_mix, spend_tier),
  (accountid, classname, is_new, is_retained, is_churned, brand_mix, spend_tier),
  (accountid, is_own, is_new, is_retained, is_churned, brand_mix, spend_tier),
  (pardate, classname, is_own, is_new, is_retained, is_churned, brand_mix),
  (pardate, classname, is_own, is_new, is_retained, is_churned, spend_tier),
  (pardate, classname, is_own, brand_mix, spend_tier),
  (pardate, classname, is_new, is_retained, is_churned, brand_mix, spend_tier),
  (pardate, is_own, is_new, is_retained, is_churned, brand_mix, spend_tier),
  (classname, is_own, is_new, is_retained, is_churned, brand_mix, spend_tier),
  (accountid, pardate, classname, is_own, is_new, is_retained, is_churned, brand_mix),
  (accountid, pardate, classname, is_own, is_new, is_retained, is_churned, spend_tier),
  (accountid, pardate, classname, is_own, brand_mix, spend_tier),
  (accountid, pardate, classname, is_new, is_retained, is_churned, brand_mix, spend_tier),
  (accountid, pardate, is_own, is_new, is_retained, is_churned, brand_mix, spend_tier),
  (accountid, classname, is_own, is_new, is_retained, is_churned, brand_mix, spend_tier),
  (pardate, classname, is_own, is_new, is_retained, is_churned, brand_mix, spend_tier),
  (accountid, pardate, classname, is_own, is_new, is_retained, is_churned, brand_mix, spend_tier)
)
