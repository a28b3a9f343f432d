-- Each line's first reason for staying out of the sale fact, looked up one by one.
WITH lines AS (
    SELECT r.source_code, r.l_money, d.saleid IS NOT NULL AS has_header,
           CASE WHEN d.source_code = '3000' OR length(d.cfr_date) > 10
                THEN try_strptime(substr(d.cfr_date, 1, 10), '%Y-%m-%d')::DATE END AS sale_date,
           EXISTS (SELECT 1 FROM goods_xref g WHERE g.bus_goodsid = r.source_code || r.goodsid) AS has_product,
           EXISTS (SELECT 1 FROM customer_xref c WHERE c.customerid = d.source_code || d.customerid) AS has_customer
    FROM erp_sale_rows r LEFT JOIN erp_sale_docs d ON d.saleid = r.saleid AND d.source_code = r.source_code
    WHERE r.source_code IN ('6000', '3000')
)
SELECT source_code, strftime(sale_date, '%Y%m') AS sale_month,
       CASE WHEN NOT has_header THEN 'no_header' WHEN sale_date IS NULL THEN 'no_date'
            WHEN NOT has_product THEN 'no_product' WHEN NOT has_customer THEN 'no_customer' ELSE 'loaded' END AS outcome,
       count(*) AS line_count, sum(l_money) AS amount
FROM lines GROUP BY ALL
