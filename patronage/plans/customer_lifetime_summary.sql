-- Lifetime profile per customer over all sale lines with a known product.
WITH t AS (SELECT s.*, g.is_own FROM sale_fact s JOIN goods g ON g.goodsid = s.goodsid)
SELECT customerid, min(sdate) AS first_date, max(sdate) AS last_date,
       count(DISTINCT sdate) AS active_days, count(DISTINCT date_trunc('month', sdate)) AS active_months,
       count(*) AS lines, CAST(sum(amount) AS DECIMAL(38,4)) AS total_amount,
       CAST(coalesce(sum(CASE WHEN is_own = 1 THEN amount END), 0) AS DECIMAL(38,4)) AS own_amount,
       CASE WHEN sum(amount) <> 0
            THEN CAST(coalesce(sum(CASE WHEN is_own = 1 THEN amount END), 0) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) END AS own_share
FROM t GROUP BY customerid
