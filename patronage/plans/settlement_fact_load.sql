-- June 2019 profit fact of source 6000 with default ids for unmapped keys.
WITH cost AS (
  SELECT saledtlid, sum(CASE WHEN comefrom = 4 THEN -(creditqty * unitprice) ELSE creditqty * unitprice END) AS cost
  FROM erp_ledger WHERE summary = ' 销售结算' GROUP BY saledtlid
), h AS (
  SELECT saleid, source_code, customerid,
         try_strptime(substr(cfr_date, 1, 10), '%Y-%m-%d')::DATE AS sale_date
  FROM erp_sale_docs WHERE cfr_date IS NOT NULL AND length(cfr_date) > 10
), cx AS (SELECT DISTINCT customerid, pcd_id FROM customer_xref),
gx AS (SELECT DISTINCT bus_goodsid, ownproduct_id FROM goods_xref)
SELECT strftime(h.sale_date, '%Y%m%d') || '-' || r.saledtlid || '-' || r.saleid || '-' || r.source_code AS id,
       h.sale_date AS sdate, coalesce(gx.ownproduct_id, 184715) AS goodsid,
       coalesce(cx.pcd_id, 0) AS customerid, CAST(6000 AS BIGINT) AS accountid,
       r.goodsqty AS productnumber, r.l_money AS amount,
       CAST(r.l_money - coalesce(c.cost, 0) AS DECIMAL(38,4)) AS taxmoney,
       CAST(r.l_money - coalesce(c.cost, 0) AS DECIMAL(38,4)) AS checkgrossprofit,
       '201906' AS pardate
FROM erp_sale_rows r
JOIN h ON r.saleid = h.saleid AND r.source_code = h.source_code
LEFT JOIN cost c ON c.saledtlid = r.saledtlid
LEFT JOIN gx ON gx.bus_goodsid = r.source_code || r.goodsid
LEFT JOIN cx ON cx.customerid = r.source_code || h.customerid
WHERE r.source_code = '6000' AND h.sale_date BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'
