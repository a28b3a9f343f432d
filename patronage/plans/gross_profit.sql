-- Gross profit per confirmed ERP sale line.
WITH cost AS (
  SELECT saledtlid, sum(CASE WHEN comefrom = 4 THEN -(creditqty * unitprice) ELSE creditqty * unitprice END) AS cost
  FROM erp_ledger WHERE summary = ' 销售结算' GROUP BY saledtlid
)
SELECT r.saledtlid, r.saleid, r.source_code, d.customerid, r.goodsid,
       try_strptime(substr(d.cfr_date, 1, 10), '%Y-%m-%d')::DATE AS sale_date,
       r.goodsqty, r.l_money AS amount,
       CAST(coalesce(c.cost, 0) AS DECIMAL(38,4)) AS cost,
       CAST(r.l_money - coalesce(c.cost, 0) AS DECIMAL(38,4)) AS gross_profit
FROM erp_sale_rows r
JOIN erp_sale_docs d ON r.saleid = d.saleid AND r.source_code = d.source_code
LEFT JOIN cost c ON c.saledtlid = r.saledtlid
WHERE d.cfr_date IS NOT NULL AND length(d.cfr_date) > 10
