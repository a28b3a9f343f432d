-- ERP headers kept by their source's rule, with sale date, month and validity.
SELECT saleid, source_code,
       try_strptime(substr(cfr_date, 1, 10), '%Y-%m-%d')::DATE AS sale_date,
       coalesce(strftime(try_strptime(substr(cfr_date, 1, 10), '%Y-%m-%d')::DATE, '%Y%m'), '000000') AS sale_month,
       CASE WHEN try_strptime(substr(cfr_date, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 1 ELSE 0 END AS valid
FROM erp_sale_docs
WHERE NOT (source_code = '6000' AND (cfr_date IS NULL OR length(cfr_date) <= 10))
