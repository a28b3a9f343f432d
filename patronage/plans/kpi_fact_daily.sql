-- Own-brand sale lines of 2019-06-12 with product-name id, province and city.
SELECT s.id, s.sdate, s.goodsid, g.nameid, s.customerid, s.accountid, s.productnumber,
       s.amount, s.is_gift, i.provincename, i.cityname
FROM sale_fact s JOIN goods g ON g.goodsid = s.goodsid AND g.is_own = 1
LEFT JOIN customer_info i ON i.id = s.customerid
WHERE s.sdate = DATE '2019-06-12'
