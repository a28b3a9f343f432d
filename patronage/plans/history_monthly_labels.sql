-- Monthly labels of June 2019 straight from own-brand history (group scope).
WITH o AS (
  SELECT s.customerid, s.sdate FROM sale_fact s JOIN goods g ON g.goodsid = s.goodsid AND g.is_own = 1
  WHERE s.sdate <= DATE '2019-06-30'
), a AS (
  SELECT customerid,
         min(sdate) FILTER (WHERE sdate < DATE '2019-06-01') AS pre_min,
         max(sdate) FILTER (WHERE sdate < DATE '2019-06-01') AS pre_max,
         min(sdate) FILTER (WHERE sdate >= DATE '2019-06-01') AS cur_min,
         max(sdate) FILTER (WHERE sdate >= DATE '2019-06-01') AS cur_max
  FROM o GROUP BY customerid
), f AS (
  SELECT *,
         CASE WHEN pre_max IS NULL OR (cur_min IS NOT NULL AND date_diff('day', pre_max, cur_min) > 90) THEN 1 ELSE 0 END AS n,
         CASE WHEN cur_min IS NULL AND pre_max IS NOT NULL AND date_diff('day', pre_max, DATE '2019-06-30') > 90 THEN 1 ELSE 0 END AS c
  FROM a
)
SELECT customerid, CAST(NULL AS BIGINT) AS accountid, DATE '2019-06-01' AS month,
       coalesce(pre_min, cur_min) AS first_date, CAST(NULL AS DATE) AS prev_date,
       coalesce(cur_max, pre_max) AS last_date, n AS is_new,
       CASE WHEN n = 0 AND c = 0 THEN 1 ELSE 0 END AS is_retained, c AS is_churned,
       1 AS brand_mix, 1 AS ever_own
FROM f
