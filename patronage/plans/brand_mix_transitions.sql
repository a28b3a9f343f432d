-- Brand mix at 2019-05-31 versus 2019-06-30 (group scope), 0 when not labelled before.
WITH days AS (
  SELECT DISTINCT s.customerid, g.is_own, s.sdate
  FROM sale_fact s JOIN goods g ON s.goodsid = g.goodsid WHERE s.sdate <= DATE '2019-06-30'
), cal AS (SELECT DATE '2019-05-31' AS day UNION ALL SELECT DATE '2019-06-30'),
st AS (
  SELECT c.day, d.customerid,
         max(d.sdate) FILTER (WHERE d.is_own = 1) AS o_last,
         max(d.sdate) FILTER (WHERE d.is_own = 0) AS c_last
  FROM cal c JOIN days d ON d.sdate <= c.day GROUP BY c.day, d.customerid
), mix AS (
  SELECT day, customerid,
         CASE WHEN o_last IS NOT NULL AND date_diff('day', o_last, day) <= 90
                   THEN CASE WHEN c_last IS NOT NULL AND date_diff('day', c_last, day) <= 90 THEN 2 ELSE 1 END
              WHEN o_last IS NOT NULL
                   THEN CASE WHEN c_last IS NULL THEN 1 WHEN date_diff('day', c_last, day) <= 90 THEN 3 ELSE 2 END
              ELSE 3 END AS brand_mix
  FROM st
)
SELECT coalesce(b.brand_mix, 0) AS from_mix, a.brand_mix AS to_mix, count(*) AS customers
FROM mix a LEFT JOIN mix b ON b.customerid = a.customerid AND b.day = DATE '2019-05-31'
WHERE a.day = DATE '2019-06-30'
GROUP BY 1, 2
