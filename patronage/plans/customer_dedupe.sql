-- One source customer per name, province and city: smallest id, distinct member count.
WITH src AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_code, customerid) AS rn FROM src_customers
    WHERE source_code <> 's5000') WHERE rn = 1
), step1 AS (
  SELECT source_code, customerid, customername, address,
         CASE WHEN source_code IN ('1000', '3000') THEN nullif(provincename, '') END AS p,
         CASE WHEN source_code IN ('1000', '3000') THEN nullif(cityname, '') END AS c0
  FROM src
), step2 AS (
  SELECT *, CASE WHEN p IS NULL OR c0 IS NULL THEN CASE WHEN address IS NULL THEN NULL
     WHEN address LIKE '北京市%' OR address LIKE '重庆市%' OR address LIKE '天津市%' OR address LIKE '上海市%' THEN
       CASE WHEN length(address) = 3 THEN address
            WHEN instr(substring(address, 4), '区') > 0 THEN substring(substring(address, 4), 1, instr(substring(address, 4), '区'))
            ELSE substring(address, 1, 3) END
     WHEN instr(address, '市') <= 1 THEN NULL
     WHEN instr(substring(address, 1, instr(address, '市')), '省') > 0 THEN substring(substring(address, 1, instr(address, '市')), instr(substring(address, 1, instr(address, '市')), '省') + 1)
     ELSE substring(address, 1, instr(address, '市')) END ELSE c0 END AS c
  FROM step1
), city_first AS (
  SELECT name, pid FROM (
    SELECT name, pid, row_number() OVER (PARTITION BY name ORDER BY id) AS rn
    FROM areas WHERE pid BETWEEN 1 AND 33) WHERE rn = 1
), prov AS (
  SELECT cf.name, a.name AS province FROM city_first cf LEFT JOIN areas a ON a.id = cf.pid
), step3 AS (
  SELECT s.*, prov.province FROM step2 s LEFT JOIN prov ON prov.name = s.c
), step4 AS (
  SELECT source_code, customerid, customername, province AS provincename,
         CASE WHEN province IS NULL THEN CASE WHEN instr(address, '市') > 1 THEN substring(address, 1, instr(address, '市'))
     WHEN instr(address, '区') > 1 THEN substring(address, 1, instr(address, '区'))
     WHEN instr(address, '县') > 1 THEN substring(address, 1, instr(address, '县'))
     WHEN instr(address, '镇') > 1 THEN substring(address, 1, instr(address, '镇')) END ELSE c END AS cityname
  FROM step3
), name_first AS (
  SELECT name, citycode FROM (
    SELECT name, citycode, row_number() OVER (PARTITION BY name ORDER BY id) AS rn FROM areas)
  WHERE rn = 1
), anc AS (
  SELECT a.id,
         CASE WHEN a.pid < 34 THEN a.id WHEN p.pid < 34 THEN p.id WHEN g.pid < 34 THEN g.id END AS city_id
  FROM areas a LEFT JOIN areas p ON p.id = a.pid LEFT JOIN areas g ON g.id = p.pid
), geo AS (
  SELECT s.source_code, s.customerid, s.customername, s.provincename, s.cityname,
         CASE WHEN s.provincename IS NULL THEN anc.city_id END AS city_area_id
  FROM step4 s LEFT JOIN name_first n ON n.name = s.cityname LEFT JOIN anc ON anc.id = n.citycode
)
SELECT min(source_code || customerid) AS id, customername, provincename, cityname,
       count(DISTINCT source_code || customerid) AS members
FROM geo GROUP BY customername, provincename, cityname
