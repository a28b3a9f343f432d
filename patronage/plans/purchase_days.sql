-- Distinct customer and purchase day pairs in the first half of 2019 (known products).
SELECT DISTINCT s.customerid, s.sdate FROM sale_fact s
WHERE s.sdate BETWEEN DATE '2019-01-01' AND DATE '2019-06-30'
  AND EXISTS (SELECT 1 FROM goods g WHERE g.goodsid = s.goodsid)
