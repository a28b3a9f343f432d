-- Shared category of each distinct source customer's raw type code.
WITH c AS (
  SELECT DISTINCT source_code, customerid, customertype,
         CASE source_code WHEN '1000' THEN 1000 WHEN '2000' THEN 2000 WHEN '3000' THEN 3000
              WHEN '4000' THEN 4000 WHEN 'n5000' THEN 5000 WHEN 's5000' THEN 5001
              WHEN '6000' THEN 6000 WHEN '7000' THEN 7000 END AS acc
  FROM src_customers
), r AS (SELECT DISTINCT accountid, source_customertype, customertype FROM type_rules),
ruled AS (SELECT DISTINCT accountid FROM type_rules)
SELECT c.source_code, c.customerid, c.customertype AS raw_type,
       CASE WHEN c.customertype IS NULL OR ruled.accountid IS NULL THEN ''
            ELSE coalesce(r.customertype, '其他') END AS category
FROM c LEFT JOIN ruled ON ruled.accountid = c.acc
LEFT JOIN r ON r.accountid = c.acc AND r.source_customertype = trim(c.customertype)
