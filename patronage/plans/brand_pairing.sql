-- Own-brand and competitor purchase dates side by side per customer at 2019-06-30.
WITH days AS (
  SELECT DISTINCT s.customerid, g.is_own, s.sdate
  FROM sale_fact s JOIN goods g ON s.goodsid = g.goodsid WHERE s.sdate <= DATE '2019-06-30'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customerid, is_own ORDER BY sdate DESC) AS rn FROM days
), st AS (
  SELECT customerid, is_own, min(sdate) AS f, coalesce(max(CASE WHEN rn = 2 THEN sdate END), max(sdate)) AS p,
         max(sdate) AS l
  FROM ranked GROUP BY 1, 2
)
SELECT customerid, CAST(NULL AS BIGINT) AS accountid,
       max(CASE WHEN is_own = 1 THEN f END) AS own_first, max(CASE WHEN is_own = 1 THEN p END) AS own_prev,
       max(CASE WHEN is_own = 1 THEN l END) AS own_last, max(CASE WHEN is_own = 0 THEN f END) AS comp_first,
       max(CASE WHEN is_own = 0 THEN p END) AS comp_prev, max(CASE WHEN is_own = 0 THEN l END) AS comp_last
FROM st GROUP BY customerid
