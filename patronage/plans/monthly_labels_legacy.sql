-- Legacy monthly labels of June 2019 (no brand split): daily simple labels of
-- every day of the month; a customer new on any day is new and retained.
WITH days AS (
  SELECT DISTINCT s.customerid, s.sdate FROM sale_fact s JOIN goods g ON s.goodsid = g.goodsid
  WHERE s.sdate <= DATE '2019-06-30'
), cal AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2019-06-01', DATE '2019-07-01', INTERVAL 1 DAY) t(d)
), st AS (
  SELECT c.day, d.customerid, min(d.sdate) AS first_date, max(d.sdate) AS last_date,
         max(d.sdate, 2) AS top2
  FROM cal c JOIN days d ON d.sdate <= c.day GROUP BY c.day, d.customerid
), daily AS (
  SELECT day, customerid, first_date, last_date,
         CASE WHEN len(top2) = 2 THEN top2[2] ELSE top2[1] END AS prev_date,
         CASE WHEN last_date = day AND (len(top2) = 1 OR date_diff('day', top2[2], last_date) > 90)
              THEN 1 ELSE 0 END AS is_new,
         CASE WHEN date_diff('day', last_date, day) > 90 THEN 1 ELSE 0 END AS is_churned
  FROM st
), latest_new AS (
  SELECT customerid, arg_max(first_date, day) AS f, arg_max(prev_date, day) AS p,
         arg_max(last_date, day) AS l
  FROM daily WHERE is_new = 1 GROUP BY customerid
)
SELECT d.customerid, DATE '2019-06-01' AS month,
       coalesce(n.f, d.first_date) AS first_date,
       CASE WHEN n.customerid IS NULL THEN d.prev_date ELSE n.p END AS prev_date,
       coalesce(n.l, d.last_date) AS last_date,
       CASE WHEN n.customerid IS NOT NULL THEN 1 ELSE 0 END AS is_new,
       CASE WHEN n.customerid IS NOT NULL OR d.is_churned = 0 THEN 1 ELSE 0 END AS is_retained,
       CASE WHEN n.customerid IS NULL AND d.is_churned = 1 THEN 1 ELSE 0 END AS is_churned
FROM daily d LEFT JOIN latest_new n ON n.customerid = d.customerid
WHERE d.day = DATE '2019-06-30'
