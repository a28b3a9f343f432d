-- Spend per customer in May and June 2019 side by side.
WITH prev AS (
  SELECT customerid, sum(amount) AS amt FROM sale_fact
  WHERE sdate BETWEEN DATE '2019-05-01' AND DATE '2019-05-31' GROUP BY customerid
), cur AS (
  SELECT customerid, sum(amount) AS amt FROM sale_fact
  WHERE sdate BETWEEN DATE '2019-06-01' AND DATE '2019-06-30' GROUP BY customerid
)
SELECT coalesce(p.customerid, c.customerid) AS customerid, CAST(NULL AS BIGINT) AS accountid,
       CAST(p.amt AS DECIMAL(38,4)) AS prev_amount, CAST(c.amt AS DECIMAL(38,4)) AS cur_amount,
       CAST(c.amt - p.amt AS DECIMAL(38,4)) AS change
FROM prev p FULL OUTER JOIN cur c ON p.customerid = c.customerid
