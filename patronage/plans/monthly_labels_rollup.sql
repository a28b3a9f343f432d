-- Monthly labels of June 2019 through 2019-06-30 (group scope), rolled up
-- literally from the daily labels of every day of the month.
WITH days AS (
  SELECT DISTINCT s.customerid, g.is_own, s.sdate
  FROM sale_fact s JOIN goods g ON s.goodsid = g.goodsid
  WHERE s.sdate <= DATE '2019-06-30'
), cal AS (
  SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2019-06-01', DATE '2019-07-01', INTERVAL 1 DAY) t(d)
), ranked AS (
  SELECT c.as_of, d.customerid, d.is_own, d.sdate,
         row_number() OVER (PARTITION BY c.as_of, d.customerid, d.is_own ORDER BY d.sdate DESC) AS rn
  FROM cal c JOIN days d ON d.sdate <= c.as_of
), state AS (
  SELECT as_of, customerid, is_own, min(sdate) AS first_date, max(sdate) AS last_date,
         coalesce(max(CASE WHEN rn = 2 THEN sdate END), max(sdate)) AS prev_date
  FROM ranked GROUP BY as_of, customerid, is_own
), j AS (
  SELECT k.as_of, k.customerid,
         o.first_date AS o_first, o.prev_date AS o_prev, o.last_date AS o_last,
         c.first_date AS c_first, c.prev_date AS c_prev, c.last_date AS c_last
  FROM (SELECT DISTINCT as_of, customerid FROM state) k
  LEFT JOIN state o ON o.as_of = k.as_of AND o.customerid = k.customerid AND o.is_own = 1
  LEFT JOIN state c ON c.as_of = k.as_of AND c.customerid = k.customerid AND c.is_own = 0
), daily AS (
  SELECT as_of, customerid,
         CASE WHEN o_last IS NULL THEN c_first ELSE o_first END AS first_date,
         CASE WHEN o_last IS NULL THEN c_prev ELSE o_prev END AS prev_date,
         CASE WHEN o_last IS NULL THEN c_last ELSE o_last END AS last_date,
         CASE WHEN date_diff('day', o_last, as_of) <= 90 AND o_last = as_of
                   AND (date_diff('day', o_prev, o_last) = 0 OR date_diff('day', o_prev, o_last) > 90)
              THEN 1 ELSE 0 END AS is_new,
         CASE WHEN date_diff('day', o_last, as_of) > 90 THEN 1
              WHEN o_last IS NULL AND date_diff('day', c_last, as_of) > 90 THEN 1 ELSE 0 END AS is_churned,
         CASE WHEN o_last IS NOT NULL AND date_diff('day', o_last, as_of) <= 90
                   THEN CASE WHEN c_last IS NOT NULL AND date_diff('day', c_last, as_of) <= 90 THEN 2 ELSE 1 END
              WHEN o_last IS NOT NULL
                   THEN CASE WHEN c_last IS NULL THEN 1
                             WHEN date_diff('day', c_last, as_of) <= 90 THEN 3 ELSE 2 END
              ELSE 3 END AS brand_mix,
         CASE WHEN o_last IS NULL THEN 0 ELSE 1 END AS ever_own
  FROM j
), latest_new AS (
  SELECT customerid, arg_max(first_date, as_of) AS nf, arg_max(prev_date, as_of) AS np,
         arg_max(last_date, as_of) AS nl
  FROM daily WHERE is_new = 1 GROUP BY customerid
)
SELECT d.customerid, CAST(NULL AS BIGINT) AS accountid, DATE '2019-06-01' AS month,
       CASE WHEN n.customerid IS NOT NULL THEN n.nf ELSE d.first_date END AS first_date,
       CASE WHEN n.customerid IS NOT NULL THEN n.np ELSE d.prev_date END AS prev_date,
       CASE WHEN n.customerid IS NOT NULL THEN n.nl ELSE d.last_date END AS last_date,
       CASE WHEN n.customerid IS NOT NULL THEN 1 ELSE 0 END AS is_new,
       CASE WHEN n.customerid IS NULL AND d.is_churned = 0 THEN 1 ELSE 0 END AS is_retained,
       CASE WHEN n.customerid IS NULL AND d.is_churned = 1 THEN 1 ELSE 0 END AS is_churned,
       d.brand_mix, d.ever_own
FROM daily d LEFT JOIN latest_new n ON n.customerid = d.customerid
WHERE d.as_of = DATE '2019-06-30'
