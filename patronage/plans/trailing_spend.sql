-- Trailing 91-day spend / 3 per customer and side at 2019-06-30.
SELECT s.customerid, CAST(NULL AS BIGINT) AS accountid, g.is_own,
       CAST(sum(s.amount) / 3 AS DECIMAL(38,6)) AS spend
FROM sale_fact s JOIN goods g ON g.goodsid = s.goodsid
WHERE s.sdate BETWEEN DATE '2019-06-30' - INTERVAL 90 DAY AND DATE '2019-06-30'
GROUP BY s.customerid, g.is_own
