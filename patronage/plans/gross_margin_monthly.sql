-- Every dated and priced line with its product first, then one sum per month, brand side and class.
WITH cost AS (
    SELECT saledtlid, sum(CASE WHEN comefrom = 4 THEN -1 ELSE 1 END * creditqty * unitprice) AS cost
    FROM erp_ledger WHERE summary = ' 销售结算' GROUP BY saledtlid
), line AS (
    SELECT strftime(try_strptime(substr(d.cfr_date, 1, 10), '%Y-%m-%d'), '%Y%m') AS sale_month,
           r.source_code || r.goodsid AS local_product, r.l_money AS amount, coalesce(c.cost, 0) AS cost
    FROM erp_sale_rows r JOIN erp_sale_docs d ON d.saleid = r.saleid AND d.source_code = r.source_code
    LEFT JOIN cost c ON c.saledtlid = r.saledtlid
    WHERE length(d.cfr_date) > 10 AND r.l_money IS NOT NULL
), product AS (
    SELECT bus_goodsid, any_value(ownproduct_id) AS goodsid FROM goods_xref GROUP BY bus_goodsid
)
SELECT sale_month, g.is_own, g.classname, count(*), sum(amount), sum(cost), sum(amount) - sum(cost),
       (sum(amount) - sum(cost))::DOUBLE / nullif(sum(amount), 0)::DOUBLE
FROM line LEFT JOIN product p ON p.bus_goodsid = local_product LEFT JOIN goods g ON g.goodsid = p.goodsid
WHERE sale_month IS NOT NULL
GROUP BY ALL
