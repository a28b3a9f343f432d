-- Sale lines of June 2019 by sale date, gift = unit price at most 0.1.
SELECT id, sdate, goodsid, customerid, accountid, productnumber, amount,
       CASE WHEN productnumber <> 0 AND amount / productnumber <= 0.1 THEN 1 ELSE 0 END AS is_gift,
       pardate
FROM sale_fact WHERE sdate BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'
