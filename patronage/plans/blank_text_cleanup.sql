-- Source customers with empty strings turned into NULL.
SELECT source_code, customerid, nullif(customername, '') AS customername,
       nullif(customertype, '') AS customertype, nullif(address, '') AS address,
       nullif(contact, '') AS contact, nullif(mobile, '') AS mobile,
       nullif(telephone, '') AS telephone, nullif(provincename, '') AS provincename,
       nullif(cityname, '') AS cityname
FROM src_customers
