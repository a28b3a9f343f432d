SELECT r.sudtlid, source_code, goodsid, lotid, batchid, susetdtlid, goodsqty, unitprice, sumpayqty
FROM erp_purchase_receipts r JOIN erp_purchase_settlements s ON s.sudtlid = r.sudtlid
