-- Unpaid settlement lines at their sale line's price, summed by age at the end of February 2020.
WITH debt AS (
    SELECT r.source_code, d.customerid,
           date_diff('day', try_strptime(substr(s.cfr_date, 1, 10), '%Y-%m-%d')::DATE, DATE '2020-02-29') AS age,
           (s.goodsqty - coalesce(s.receiptsumqty, 0)) * r.l_money::DOUBLE / nullif(r.goodsqty, 0) AS debt
    FROM erp_sale_settlements s LEFT JOIN erp_sale_rows r ON r.saledtlid = s.saledtlid
    LEFT JOIN erp_sale_docs d ON d.saleid = r.saleid AND d.source_code = r.source_code
    WHERE s.goodsqty - coalesce(s.receiptsumqty, 0) IS DISTINCT FROM 0
)
SELECT source_code, customerid, coalesce(sum(debt) FILTER (age <= 30), 0), coalesce(sum(debt) FILTER (age BETWEEN 31 AND 60), 0),
       coalesce(sum(debt) FILTER (age BETWEEN 61 AND 90), 0), coalesce(sum(debt) FILTER (age > 90), 0),
       coalesce(sum(debt) FILTER (age IS NULL), 0), count(*) - count(debt)
FROM debt GROUP BY source_code, customerid
