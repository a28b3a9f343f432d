-- Spend and lines per customer, brand side and sale day (group scope).
SELECT s.customerid, CAST(NULL AS BIGINT) AS accountid, g.is_own, s.sdate,
       CAST(sum(s.amount) AS DECIMAL(38,4)) AS amount, count(*) AS lines
FROM sale_fact s JOIN goods g ON s.goodsid = g.goodsid
GROUP BY s.customerid, g.is_own, s.sdate
