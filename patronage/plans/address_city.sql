-- City parsed from each distinct non-null source-customer address.
SELECT address, CASE WHEN address IS NULL THEN NULL
     WHEN address LIKE '北京市%' OR address LIKE '重庆市%' OR address LIKE '天津市%' OR address LIKE '上海市%' THEN
       CASE WHEN length(address) = 3 THEN address
            WHEN instr(substring(address, 4), '区') > 0 THEN substring(substring(address, 4), 1, instr(substring(address, 4), '区'))
            ELSE substring(address, 1, 3) END
     WHEN instr(address, '市') <= 1 THEN NULL
     WHEN instr(substring(address, 1, instr(address, '市')), '省') > 0 THEN substring(substring(address, 1, instr(address, '市')), instr(substring(address, 1, instr(address, '市')), '省') + 1)
     ELSE substring(address, 1, instr(address, '市')) END AS city
FROM (SELECT DISTINCT address FROM src_customers WHERE address IS NOT NULL)
