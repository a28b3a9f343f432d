-- Legacy labels without a brand split at 2019-06-30.
WITH days AS (
  SELECT DISTINCT s.customerid, s.sdate FROM sale_fact s JOIN goods g ON s.goodsid = g.goodsid
  WHERE s.sdate <= DATE '2019-06-30'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customerid ORDER BY sdate DESC) AS rn FROM days
), st AS (
  SELECT customerid, min(sdate) AS first_date, coalesce(max(CASE WHEN rn = 2 THEN sdate END), max(sdate)) AS prev_date,
         max(sdate) AS last_date
  FROM ranked GROUP BY customerid
)
SELECT customerid, DATE '2019-06-30' AS as_of, first_date, prev_date, last_date,
       CASE WHEN last_date = DATE '2019-06-30' AND (date_diff('day', prev_date, last_date) = 0
                 OR date_diff('day', prev_date, last_date) > 90) THEN 1 ELSE 0 END AS is_new,
       CASE WHEN date_diff('day', last_date, DATE '2019-06-30') <= 90 THEN 1 ELSE 0 END AS is_retained,
       CASE WHEN date_diff('day', last_date, DATE '2019-06-30') > 90 THEN 1 ELSE 0 END AS is_churned
FROM st
