SELECT s.salesetdtlid, s.saledtlid, d.source_code, d.goodsid, d.lotid, d.batchid, s.cfr_date, s.goodsqty, s.receiptsumqty,
       sum(p.goodsqty), coalesce(sum(p.sumpayqty), 0),
       (sum(p.goodsqty * p.unitprice) / nullif(sum(p.goodsqty) FILTER (p.unitprice IS NOT NULL), 0))::DECIMAL(38,4)
FROM erp_sale_settlements s
JOIN erp_shipments d ON d.saledtlid = s.saledtlid
JOIN erp_purchase_receipts r ON r.source_code = d.source_code AND r.goodsid = d.goodsid AND r.lotid = d.lotid AND r.batchid = d.batchid
JOIN erp_purchase_settlements p ON p.sudtlid = r.sudtlid
GROUP BY ALL
