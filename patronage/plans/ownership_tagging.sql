-- Sale lines with the brand side of their product.
SELECT s.*, g.is_own FROM sale_fact s JOIN goods g ON g.goodsid = s.goodsid
