-- Daily labels on 2019-06-30, group scope, written branch by branch:
-- one SELECT per combination of own-brand and competitor activity.
WITH days AS (
  SELECT DISTINCT s.customerid, g.is_own, s.sdate
  FROM sale_fact s JOIN goods g ON s.goodsid = g.goodsid
  WHERE s.sdate <= DATE '2019-06-30'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customerid, is_own ORDER BY sdate DESC) AS rn
  FROM days
), state AS (
  SELECT customerid, is_own, min(sdate) AS first_date, max(sdate) AS last_date,
         coalesce(max(CASE WHEN rn = 2 THEN sdate END), max(sdate)) AS prev_date
  FROM ranked GROUP BY customerid, is_own
), o AS (SELECT * FROM state WHERE is_own = 1),
c AS (SELECT * FROM state WHERE is_own = 0),
k AS (SELECT customerid FROM o UNION SELECT customerid FROM c),
j AS (
  SELECT k.customerid,
         o.first_date AS o_first, o.prev_date AS o_prev, o.last_date AS o_last,
         c.first_date AS c_first, c.prev_date AS c_prev, c.last_date AS c_last,
         date_diff('day', o.last_date, DATE '2019-06-30') AS o_idle,
         date_diff('day', c.last_date, DATE '2019-06-30') AS c_idle,
         date_diff('day', o.prev_date, o.last_date) AS gap
  FROM k LEFT JOIN o ON k.customerid = o.customerid LEFT JOIN c ON k.customerid = c.customerid
), flagged AS (
  SELECT *,
         CASE WHEN o_last = DATE '2019-06-30' AND (gap = 0 OR gap > 90) THEN 1 ELSE 0 END AS new_flag,
         CASE WHEN o_last < DATE '2019-06-30' OR gap <= 90 THEN 1 ELSE 0 END AS ret_flag
  FROM j
)
SELECT customerid, CAST(NULL AS BIGINT) AS accountid, DATE '2019-06-30' AS as_of,
       o_first AS first_date, o_prev AS prev_date, o_last AS last_date,
       new_flag AS is_new, ret_flag AS is_retained, 0 AS is_churned, 2 AS brand_mix, 1 AS ever_own
FROM flagged WHERE o_idle <= 90 AND c_idle <= 90
UNION ALL
SELECT customerid, NULL, DATE '2019-06-30', o_first, o_prev, o_last, new_flag, ret_flag, 0, 1, 1
FROM flagged WHERE o_idle <= 90 AND (c_idle > 90 OR c_last IS NULL)
UNION ALL
SELECT customerid, NULL, DATE '2019-06-30', o_first, o_prev, o_last, 0, 0, 1, 3, 1
FROM flagged WHERE o_idle > 90 AND c_idle <= 90
UNION ALL
SELECT customerid, NULL, DATE '2019-06-30', c_first, c_prev, c_last, 0, 1, 0, 3, 0
FROM flagged WHERE o_last IS NULL AND c_idle <= 90
UNION ALL
SELECT customerid, NULL, DATE '2019-06-30', o_first, o_prev, o_last, 0, 0, 1, 1, 1
FROM flagged WHERE o_idle > 90 AND c_last IS NULL
UNION ALL
SELECT customerid, NULL, DATE '2019-06-30', o_first, o_prev, o_last, 0, 0, 1, 2, 1
FROM flagged WHERE o_idle > 90 AND c_idle > 90
UNION ALL
SELECT customerid, NULL, DATE '2019-06-30', c_first, c_prev, c_last, 0, 0, 1, 3, 0
FROM flagged WHERE o_last IS NULL AND c_idle > 90
