-- Shipments with their contacts looked up line by line.
WITH person AS (
    SELECT DISTINCT source_code, customerid, customername, contact, coalesce(mobile, telephone) AS phone FROM src_customers
), shipped AS (
    SELECT s.source_code, s.goodsid, s.lotid, d.customerid, r.goodsqty,
           try_strptime(substr(d.cfr_date, 1, 10), '%Y-%m-%d')::DATE AS day
    FROM erp_shipments s LEFT JOIN erp_sale_rows r ON r.saledtlid = s.saledtlid AND r.source_code = s.source_code
    LEFT JOIN erp_sale_docs d ON d.saleid = r.saleid AND d.source_code = r.source_code
)
SELECT s.source_code, s.goodsid, s.lotid, s.customerid, count(*), sum(s.goodsqty)::BIGINT, min(day), max(day),
       p.customername, p.contact, p.phone
FROM shipped s LEFT JOIN person p ON p.source_code = s.source_code AND p.customerid = s.customerid
GROUP BY ALL
