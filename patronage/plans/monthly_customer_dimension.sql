-- Monthly customer dimension of June 2019 through 06-30 (group scope): monthly
-- labels from the daily labels of every day, June's tiers in force, details.
WITH days AS (
  SELECT DISTINCT s.customerid, g.is_own, s.sdate FROM sale_fact s JOIN goods g ON g.goodsid = s.goodsid
  WHERE s.sdate <= DATE '2019-06-30'
), cal AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2019-06-01', DATE '2019-07-01', INTERVAL 1 DAY) t(d)
), st AS (
  SELECT c.day, d.customerid,
         min(d.sdate) FILTER (WHERE d.is_own = 1) AS o_first, max(d.sdate) FILTER (WHERE d.is_own = 1) AS o_last,
         max(d.sdate, 2) FILTER (WHERE d.is_own = 1) AS o_top2,
         min(d.sdate) FILTER (WHERE d.is_own = 0) AS c_first, max(d.sdate) FILTER (WHERE d.is_own = 0) AS c_last
  FROM cal c JOIN days d ON d.sdate <= c.day GROUP BY c.day, d.customerid
), daily AS (
  SELECT day, customerid,
         CASE WHEN o_last IS NULL THEN c_first ELSE o_first END AS first_date,
         CASE WHEN o_last IS NULL THEN c_last ELSE o_last END AS last_date,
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
), latest_new AS (
  SELECT customerid, arg_max(first_date, day) AS nf, arg_max(last_date, day) AS nl
  FROM daily WHERE is_new = 1 GROUP BY customerid
), labels AS (
  SELECT d.customerid,
         CASE WHEN n.customerid IS NOT NULL THEN n.nf ELSE d.first_date END AS first_date,
         CASE WHEN n.customerid IS NOT NULL THEN n.nl ELSE d.last_date END AS last_date,
         CASE WHEN n.customerid IS NOT NULL THEN 1 ELSE 0 END AS is_new,
         CASE WHEN n.customerid IS NULL AND d.is_churned = 0 THEN 1 ELSE 0 END AS is_retained,
         CASE WHEN n.customerid IS NULL AND d.is_churned = 1 THEN 1 ELSE 0 END AS is_churned,
         d.brand_mix, d.ever_own
  FROM daily d LEFT JOIN latest_new n ON n.customerid = d.customerid
  WHERE d.day = DATE '2019-06-30'
), may_days AS (SELECT * FROM days WHERE sdate <= DATE '2019-05-31'),
own_days AS (
  SELECT customerid, sdate, lag(sdate) OVER (PARTITION BY customerid ORDER BY sdate) AS prev
  FROM may_days WHERE is_own = 1
), may_new AS (
  SELECT DISTINCT customerid FROM own_days
  WHERE sdate >= DATE '2019-05-01' AND (prev IS NULL OR date_diff('day', prev, sdate) > 90)
), may_latest AS (
  SELECT customerid, max(sdate) FILTER (WHERE is_own = 1) AS o_last,
         max(sdate) FILTER (WHERE is_own = 0) AS c_last
  FROM may_days GROUP BY customerid
), may_labels AS (
  SELECT l.customerid,
         CASE WHEN n.customerid IS NOT NULL THEN 'new'
              WHEN l.o_last IS NOT NULL AND date_diff('day', l.o_last, DATE '2019-05-31') > 90 THEN 'churned'
              WHEN l.o_last IS NULL AND date_diff('day', l.c_last, DATE '2019-05-31') > 90 THEN 'churned'
              ELSE 'retained' END AS label,
         CASE WHEN l.o_last IS NULL THEN 0 ELSE 1 END AS ever_own
  FROM may_latest l LEFT JOIN may_new n ON n.customerid = l.customerid
), sales AS (
  SELECT s.customerid, g.is_own, s.sdate, s.amount FROM sale_fact s JOIN goods g ON g.goodsid = s.goodsid
  WHERE s.sdate <= DATE '2019-06-30'
), win AS (
  SELECT customerid, is_own, sum(amount) AS total FROM sales
  WHERE sdate BETWEEN DATE '2019-03-02' AND DATE '2019-05-31' GROUP BY customerid, is_own
), mon AS (
  SELECT customerid, is_own, sum(amount) AS total FROM sales
  WHERE sdate BETWEEN DATE '2019-05-01' AND DATE '2019-05-31' GROUP BY customerid, is_own
), firsts AS (SELECT customerid, is_own, min(sdate) AS first_day FROM sales GROUP BY customerid, is_own),
newcomers AS (
  SELECT s.customerid, s.is_own, sum(s.amount) AS total FROM sales s
  JOIN firsts f ON f.customerid = s.customerid AND f.is_own = s.is_own AND f.first_day = s.sdate
  WHERE f.first_day >= DATE '2019-06-01' GROUP BY s.customerid, s.is_own
), tiers AS (
  SELECT l.customerid, w.is_own,
         CASE WHEN w.total / 3 < 10000 THEN 1 WHEN w.total / 3 > 10000 AND w.total / 3 < 100000 THEN 2
              WHEN w.total / 3 > 100000 AND w.total / 3 < 1000000 THEN 3 ELSE 4 END AS tier
  FROM may_labels l JOIN win w ON w.customerid = l.customerid WHERE l.label = 'retained'
  UNION ALL
  SELECT l.customerid, m.is_own,
         CASE WHEN m.total < 10000 THEN 1 WHEN m.total > 10000 AND m.total < 100000 THEN 2
              WHEN m.total > 100000 AND m.total < 1000000 THEN 3 ELSE 4 END
  FROM may_labels l JOIN mon m ON m.customerid = l.customerid WHERE l.label = 'new'
  UNION ALL
  SELECT customerid, ever_own, 0 FROM may_labels WHERE label = 'churned'
  UNION ALL
  SELECT customerid, is_own,
         CASE WHEN total < 10000 THEN 1 WHEN total > 10000 AND total < 100000 THEN 2
              WHEN total > 100000 AND total < 1000000 THEN 3 ELSE 4 END
  FROM newcomers
)
SELECT l.customerid, CAST(NULL AS BIGINT) AS accountid, DATE '2019-06-01' AS month,
       l.first_date, l.last_date, l.is_new, l.is_retained, l.is_churned, l.brand_mix, l.ever_own,
       CASE WHEN l.is_churned = 1 THEN 0 ELSE t.tier END AS spend_tier,
       coalesce(i.customname, '其他') AS customname, coalesce(i.customtype, '其他') AS customtype,
       coalesce(i.address, '其他') AS address, coalesce(i.contactname, '其他') AS contactname,
       coalesce(i.phone, '其他') AS phonenum, coalesce(i.provincename, '其他') AS provincename,
       coalesce(i.cityname, '其他') AS cityname
FROM labels l JOIN tiers t ON t.customerid = l.customerid AND t.is_own = l.ever_own
LEFT JOIN customer_info i ON i.id = l.customerid
