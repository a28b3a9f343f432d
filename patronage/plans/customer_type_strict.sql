-- Conformed source customers whose type code has a rule, with the category.
WITH u AS (
  SELECT source_code || customerid AS id,
         CAST(CASE source_code WHEN '1000' THEN 1000 WHEN '2000' THEN 2000 WHEN '3000' THEN 3000
              WHEN '4000' THEN 4000 WHEN 'n5000' THEN 5000 WHEN 's5000' THEN 5001
              WHEN '6000' THEN 6000 WHEN '7000' THEN 7000 END AS BIGINT) AS accountid,
         source_code, customerid, customername, coalesce(customertype, '-1') AS customertype,
         address, contact AS contactname, coalesce(mobile, telephone) AS phone, provincename, cityname
  FROM src_customers
), r AS (SELECT DISTINCT accountid, source_customertype, customertype FROM type_rules)
SELECT u.id, u.accountid, u.source_code, u.customerid, u.customername, r.customertype,
       u.address, u.contactname, u.phone, u.provincename, u.cityname
FROM u JOIN r ON r.accountid = u.accountid AND r.source_customertype = u.customertype
