-- Own-brand lines per customer in the 31 days ending 2019-06-30.
SELECT s.customerid, count(*) AS lines
FROM sale_fact s JOIN goods g ON g.goodsid = s.goodsid AND g.is_own = 1
WHERE s.sdate BETWEEN DATE '2019-05-31' AND DATE '2019-06-30'
GROUP BY s.customerid
