-- Customers whose own-brand buying lapsed (more than 90 idle days at
-- 2019-06-30) while they bought competitor goods within 90 days, with the
-- competitor spend and lines of the trailing 91 days (group scope).
WITH t AS (
  SELECT s.customerid, g.is_own, s.sdate, s.amount
  FROM sale_fact s JOIN goods g ON g.goodsid = s.goodsid WHERE s.sdate <= DATE '2019-06-30'
), sides AS (
  SELECT customerid, max(sdate) FILTER (WHERE is_own = 1) AS o_last,
         max(sdate) FILTER (WHERE is_own = 0) AS c_last
  FROM t GROUP BY customerid
), comp AS (
  SELECT customerid, CAST(sum(amount) AS DECIMAL(38,4)) AS competitor_spend,
         count(*) AS competitor_lines
  FROM t WHERE is_own = 0 AND sdate BETWEEN DATE '2019-04-01' AND DATE '2019-06-30'
  GROUP BY customerid
)
SELECT s.customerid, CAST(NULL AS BIGINT) AS accountid, DATE '2019-06-30' AS as_of,
       s.o_last AS last_own_date, c.competitor_spend, c.competitor_lines
FROM sides s JOIN comp c ON c.customerid = s.customerid
WHERE date_diff('day', s.o_last, DATE '2019-06-30') > 90
  AND date_diff('day', s.c_last, DATE '2019-06-30') <= 90
