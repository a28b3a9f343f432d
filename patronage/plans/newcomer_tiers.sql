-- Tiers of customer sides first seen on 2019-06-12, from that day's spend.
WITH t AS (
  SELECT s.customerid, g.is_own, s.sdate, s.amount FROM sale_fact s JOIN goods g ON g.goodsid = s.goodsid
), f AS (SELECT customerid, is_own, min(sdate) AS first_day FROM t GROUP BY customerid, is_own)
SELECT t.customerid, CAST(NULL AS BIGINT) AS accountid, t.is_own,
       CASE WHEN sum(t.amount) < 10000 THEN 1 WHEN sum(t.amount) > 10000 AND sum(t.amount) < 100000 THEN 2
            WHEN sum(t.amount) > 100000 AND sum(t.amount) < 1000000 THEN 3 ELSE 4 END AS spend_tier,
       DATE '2019-06-01' AS month
FROM t JOIN f ON f.customerid = t.customerid AND f.is_own = t.is_own AND f.first_day = DATE '2019-06-12'
WHERE t.sdate = DATE '2019-06-12'
GROUP BY t.customerid, t.is_own
