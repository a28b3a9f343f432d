-- Source customers (s5000 excluded) missing from the customer crosswalk.
SELECT s.source_code || s.customerid AS id, s.customername AS customname,
       s.customertype AS customtype, s.address,
       CASE WHEN s.source_code IN ('1000', '3000') THEN s.provincename ELSE '' END AS provincename,
       CASE WHEN s.source_code IN ('1000', '3000') THEN s.cityname ELSE '' END AS cityname,
       s.contact AS contactname, coalesce(s.mobile, s.telephone) AS phone
FROM src_customers s
WHERE s.source_code <> 's5000'
  AND NOT EXISTS (SELECT 1 FROM customer_xref x WHERE x.customerid = s.source_code || s.customerid)
