-- Master customers with full-width commas turned into spaces and ASCII commas removed.
SELECT id,
       replace(replace(customname, '，', ' '), ',', '') AS customname,
       replace(replace(customtype, '，', ' '), ',', '') AS customtype,
       replace(replace(address, '，', ' '), ',', '') AS address,
       replace(replace(contactname, '，', ' '), ',', '') AS contactname,
       replace(replace(phone, '，', ' '), ',', '') AS phone,
       replace(replace(provincename, '，', ' '), ',', '') AS provincename,
       replace(replace(cityname, '，', ' '), ',', '') AS cityname,
       replace(replace(isexcel, '，', ' '), ',', '') AS isexcel
FROM customer_info
