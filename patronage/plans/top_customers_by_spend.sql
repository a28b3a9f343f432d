-- The 100 customers with the largest spend from 2019-01-01 to 2019-06-30.
WITH spend AS (
  SELECT customerid, CAST(sum(amount) AS DECIMAL(38,4)) AS spend
  FROM sale_fact WHERE sdate BETWEEN DATE '2019-01-01' AND DATE '2019-06-30'
  GROUP BY customerid HAVING sum(amount) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customerid) AS INTEGER) AS rank, customerid, spend
FROM spend ORDER BY spend DESC, customerid LIMIT 100
