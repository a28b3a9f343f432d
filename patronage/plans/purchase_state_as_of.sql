-- Purchase state per customer and brand side on 2019-06-30 (group scope).
WITH days AS (
  SELECT DISTINCT s.customerid, g.is_own, s.sdate
  FROM sale_fact s JOIN goods g ON s.goodsid = g.goodsid
  WHERE s.sdate <= DATE '2019-06-30'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customerid, is_own ORDER BY sdate DESC) AS rn
  FROM days
)
SELECT customerid, CAST(NULL AS BIGINT) AS accountid, is_own,
       min(sdate) AS first_date,
       coalesce(max(CASE WHEN rn = 2 THEN sdate END), max(sdate)) AS prev_date,
       max(sdate) AS last_date, DATE '2019-06-30' AS as_of
FROM ranked GROUP BY customerid, is_own
