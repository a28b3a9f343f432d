-- Distinct buying customers (exact) and lines per sale month and province.
SELECT strftime(s.sdate, '%Y%m') AS month, coalesce(i.provincename, '其他') AS provincename,
       CAST(count(DISTINCT s.customerid) AS DOUBLE) AS est_customers, count(*) AS lines
FROM sale_fact s LEFT JOIN customer_info i ON i.id = s.customerid
GROUP BY 1, 2
