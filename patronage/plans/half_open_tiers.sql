-- Half-open spend tiers from the May 2019 labels (group scope), effective June 2019.
WITH days AS (
  SELECT DISTINCT s.customerid, g.is_own, s.sdate FROM sale_fact s JOIN goods g ON g.goodsid = s.goodsid
  WHERE s.sdate <= DATE '2019-05-31'
), own_days AS (
  SELECT customerid, sdate, lag(sdate) OVER (PARTITION BY customerid ORDER BY sdate) AS prev
  FROM days WHERE is_own = 1
), new_keys AS (
  SELECT DISTINCT customerid FROM own_days
  WHERE sdate >= DATE '2019-05-01' AND (prev IS NULL OR date_diff('day', prev, sdate) > 90)
), latest AS (
  SELECT customerid, max(sdate) FILTER (WHERE is_own = 1) AS o_last,
         max(sdate) FILTER (WHERE is_own = 0) AS c_last
  FROM days GROUP BY customerid
), labels AS (
  SELECT l.customerid,
         CASE WHEN n.customerid IS NOT NULL THEN 'new'
              WHEN l.o_last IS NOT NULL AND date_diff('day', l.o_last, DATE '2019-05-31') > 90 THEN 'churned'
              WHEN l.o_last IS NULL AND date_diff('day', l.c_last, DATE '2019-05-31') > 90 THEN 'churned'
              ELSE 'retained' END AS label,
         CASE WHEN l.o_last IS NULL THEN 0 ELSE 1 END AS ever_own
  FROM latest l LEFT JOIN new_keys n ON n.customerid = l.customerid
), sales AS (
  SELECT s.customerid, g.is_own, s.sdate, s.amount FROM sale_fact s JOIN goods g ON g.goodsid = s.goodsid
  WHERE s.sdate BETWEEN DATE '2019-03-02' AND DATE '2019-05-31'
), win AS (SELECT customerid, is_own, sum(amount) AS total FROM sales GROUP BY customerid, is_own),
mon AS (
  SELECT customerid, is_own, sum(amount) AS total FROM sales
  WHERE sdate >= DATE '2019-05-01' GROUP BY customerid, is_own
)
SELECT l.customerid, CAST(NULL AS BIGINT) AS accountid, w.is_own,
       CASE WHEN w.total IS NULL THEN NULL WHEN w.total / 3 < 10000 THEN 1 WHEN w.total / 3 < 100000 THEN 2
            WHEN w.total / 3 < 1000000 THEN 3 ELSE 4 END AS spend_tier,
       DATE '2019-06-01' AS month
FROM labels l JOIN win w ON w.customerid = l.customerid WHERE l.label = 'retained'
UNION ALL
SELECT l.customerid, NULL, m.is_own,
       CASE WHEN m.total IS NULL THEN NULL WHEN m.total < 10000 THEN 1 WHEN m.total < 100000 THEN 2
            WHEN m.total < 1000000 THEN 3 ELSE 4 END,
       DATE '2019-06-01'
FROM labels l JOIN mon m ON m.customerid = l.customerid WHERE l.label = 'new'
UNION ALL
SELECT customerid, NULL, ever_own, 0, DATE '2019-06-01' FROM labels WHERE label = 'churned'
