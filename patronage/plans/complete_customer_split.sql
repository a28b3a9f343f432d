-- Source customers flagged complete when province and city are both present.
SELECT source_code, customerid, nullif(address, '') AS address,
       nullif(provincename, '') AS provincename, nullif(cityname, '') AS cityname,
       CASE WHEN nullif(provincename, '') IS NOT NULL AND nullif(cityname, '') IS NOT NULL THEN 1 ELSE 0 END AS is_complete
FROM src_customers
