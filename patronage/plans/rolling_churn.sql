-- Customers entering or leaving the 31-day own-brand window at 2019-06-30.
WITH c AS (
  SELECT s.customerid,
         count(*) FILTER (WHERE s.sdate BETWEEN DATE '2019-05-31' AND DATE '2019-06-30') AS today_lines,
         count(*) FILTER (WHERE s.sdate BETWEEN DATE '2019-05-30' AND DATE '2019-06-29') AS yesterday_lines
  FROM sale_fact s JOIN goods g ON g.goodsid = s.goodsid AND g.is_own = 1
  GROUP BY s.customerid
)
SELECT customerid, DATE '2019-06-30' AS as_of, today_lines, yesterday_lines,
       CASE WHEN today_lines > 0 THEN 'new' ELSE 'lost' END AS status
FROM c WHERE (today_lines > 0) <> (yesterday_lines > 0)
