-- Own-brand share of sales per sale month and customer city.
WITH t AS (
  SELECT strftime(s.sdate, '%Y%m') AS month, coalesce(i.cityname, '其他') AS cityname,
         g.is_own, s.amount
  FROM sale_fact s JOIN goods g ON g.goodsid = s.goodsid
  LEFT JOIN customer_info i ON i.id = s.customerid
)
SELECT month, cityname,
       CAST(coalesce(sum(CASE WHEN is_own = 1 THEN amount END), 0) AS DECIMAL(38,4)) AS own_amount,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS total_amount,
       CASE WHEN coalesce(sum(amount), 0) <> 0
            THEN CAST(coalesce(sum(CASE WHEN is_own = 1 THEN amount END), 0) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) END AS share
FROM t GROUP BY month, cityname
