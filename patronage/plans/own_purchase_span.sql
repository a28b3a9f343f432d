-- First and last own-brand purchase day per customer, 2016-10-01 to 2019-05-31.
SELECT s.customerid, CAST(NULL AS BIGINT) AS accountid, min(s.sdate) AS first_own, max(s.sdate) AS last_own
FROM sale_fact s JOIN goods g ON g.goodsid = s.goodsid AND g.is_own = 1
WHERE s.sdate BETWEEN DATE '2016-10-01' AND DATE '2019-05-31'
GROUP BY s.customerid
