-- New, retained and churned customers per month (2019-01 to 2019-06) and
-- province (group scope), from the daily labels of every day.
WITH days AS (
  SELECT DISTINCT s.customerid, g.is_own, s.sdate
  FROM sale_fact s JOIN goods g ON s.goodsid = g.goodsid WHERE s.sdate <= DATE '2019-06-30'
), cal AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2019-01-01', DATE '2019-07-01', INTERVAL 1 DAY) t(d)
), st AS (
  SELECT c.day, d.customerid,
         max(d.sdate) FILTER (WHERE d.is_own = 1) AS o_last,
         max(d.sdate) FILTER (WHERE d.is_own = 0) AS c_last,
         max(d.sdate, 2) FILTER (WHERE d.is_own = 1) AS o_top2
  FROM cal c JOIN days d ON d.sdate <= c.day GROUP BY c.day, d.customerid
), daily AS (
  SELECT day, customerid,
         CASE WHEN o_last = day AND (len(o_top2) = 1 OR date_diff('day', o_top2[2], o_last) > 90)
              THEN 1 ELSE 0 END AS is_new,
         CASE WHEN o_last IS NOT NULL AND date_diff('day', o_last, day) > 90 THEN 1
              WHEN o_last IS NULL AND date_diff('day', c_last, day) > 90 THEN 1 ELSE 0 END AS is_churned
  FROM st
), monthly AS (
  SELECT date_trunc('month', day) AS month, customerid, max(is_new) AS was_new,
         arg_max(is_churned, day) AS churned_at_end, max(day) AS last_day
  FROM daily GROUP BY 1, 2
)
SELECT CAST(m.month AS DATE) AS month, coalesce(i.provincename, '其他') AS provincename,
       count(*) FILTER (WHERE m.was_new = 1) AS new,
       count(*) FILTER (WHERE m.was_new = 0 AND m.churned_at_end = 0) AS retained,
       count(*) FILTER (WHERE m.was_new = 0 AND m.churned_at_end = 1) AS churned,
       count(*) AS customers
FROM monthly m LEFT JOIN customer_info i ON i.id = m.customerid
WHERE m.last_day = last_day(m.month)
GROUP BY 1, 2
