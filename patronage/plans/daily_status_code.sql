-- One exclusive lifecycle code per customer at 2019-06-30: 0 new, 2 churned, 1 otherwise.
WITH days AS (
  SELECT DISTINCT s.customerid, s.sdate FROM sale_fact s JOIN goods g ON s.goodsid = g.goodsid
  WHERE s.sdate <= DATE '2019-06-30'
), st AS (
  SELECT customerid, max(sdate) AS last_date, max(sdate, 2) AS top2 FROM days GROUP BY customerid
)
SELECT customerid, DATE '2019-06-30' AS as_of, last_date,
       CASE WHEN last_date = DATE '2019-06-30'
                 AND (len(top2) = 1 OR date_diff('day', top2[2], last_date) > 90) THEN 0
            WHEN date_diff('day', last_date, DATE '2019-06-30') > 90 THEN 2 ELSE 1 END AS status
FROM st
