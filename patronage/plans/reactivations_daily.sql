-- Per day of the first half of 2019, new customers (group scope) split into
-- first-time buyers and returns after more than 90 idle days, from the daily
-- labels of each day computed one by one.
WITH days AS (
  SELECT DISTINCT s.customerid, g.is_own, s.sdate
  FROM sale_fact s JOIN goods g ON s.goodsid = g.goodsid WHERE s.sdate <= DATE '2019-06-30'
), cal AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2019-01-01', DATE '2019-07-01', INTERVAL 1 DAY) t(d)
), own_state AS (
  SELECT c.day, d.customerid, max(d.sdate) AS last_date, max(d.sdate, 2) AS top2
  FROM cal c JOIN days d ON d.is_own = 1 AND d.sdate <= c.day
  GROUP BY c.day, d.customerid
), labelled AS (
  SELECT day, customerid,
         CASE WHEN len(top2) = 1 THEN 0 ELSE date_diff('day', top2[2], last_date) END AS gap
  FROM own_state WHERE last_date = day
)
SELECT c.day,
       count(*) FILTER (WHERE l.gap = 0) AS first_time,
       count(*) FILTER (WHERE l.gap > 90) AS reactivated
FROM cal c LEFT JOIN labelled l ON l.day = c.day
GROUP BY c.day
