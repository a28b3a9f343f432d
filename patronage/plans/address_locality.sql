-- Leading locality of each distinct non-null source-customer address.
SELECT address, CASE WHEN instr(address, '市') > 1 THEN substring(address, 1, instr(address, '市'))
     WHEN instr(address, '区') > 1 THEN substring(address, 1, instr(address, '区'))
     WHEN instr(address, '县') > 1 THEN substring(address, 1, instr(address, '县'))
     WHEN instr(address, '镇') > 1 THEN substring(address, 1, instr(address, '镇')) END AS locality
FROM (SELECT DISTINCT address FROM src_customers WHERE address IS NOT NULL)
