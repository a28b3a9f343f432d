-- June 2019 sale fact rows of source 6000.
WITH h AS (
  SELECT saleid, source_code, customerid,
         try_strptime(substr(cfr_date, 1, 10), '%Y-%m-%d')::DATE AS sale_date
  FROM erp_sale_docs
  WHERE source_code = '6000' AND cfr_date IS NOT NULL AND length(cfr_date) > 10
), cx AS (SELECT DISTINCT customerid, pcd_id FROM customer_xref),
gx AS (SELECT DISTINCT bus_goodsid, ownproduct_id, quantity FROM goods_xref)
SELECT strftime(h.sale_date, '%Y%m%d') || '-' || r.saledtlid || '-' || r.saleid || '-' || r.source_code AS id,
       h.sale_date AS sdate, gx.ownproduct_id AS goodsid, coalesce(cx.pcd_id, 0) AS customerid,
       CAST(6000 AS BIGINT) AS accountid, r.goodsqty * gx.quantity AS productnumber,
       r.l_money AS amount,
       CASE WHEN r.goodsqty <> 0 AND r.l_money / r.goodsqty * gx.quantity < 1 THEN 1 ELSE 0 END AS is_gift,
       '201906' AS pardate
FROM erp_sale_rows r
JOIN h ON r.saleid = h.saleid AND r.source_code = h.source_code
JOIN gx ON gx.bus_goodsid = r.source_code || r.goodsid
LEFT JOIN cx ON cx.customerid = r.source_code || h.customerid
WHERE r.source_code = '6000' AND h.sale_date BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'
