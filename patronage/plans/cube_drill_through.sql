-- Star lines behind the cell pardate 201906, classname 抗感染, own brand.
WITH snapshot AS (
WITH days AS (
  SELECT DISTINCT s.customerid, g.is_own, s.sdate FROM sale_fact s JOIN goods g ON g.goodsid = s.goodsid
  WHERE s.sdate <= DATE '2019-06-30'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customerid, is_own ORDER BY sdate DESC) AS rn FROM days
), st AS (
  SELECT customerid, is_own, min(sdate) AS f, coalesce(max(CASE WHEN rn = 2 THEN sdate END), max(sdate)) AS p,
         max(sdate) AS l
  FROM ranked GROUP BY customerid, is_own
), j AS (
  SELECT k.customerid, o.f AS of_, o.p AS op, o.l AS ol, c.f AS cf, c.p AS cp, c.l AS cl
  FROM (SELECT DISTINCT customerid FROM st) k
  LEFT JOIN st o ON o.customerid = k.customerid AND o.is_own = 1
  LEFT JOIN st c ON c.customerid = k.customerid AND c.is_own = 0
), labels AS (
  SELECT customerid,
         CASE WHEN ol IS NULL THEN cf ELSE of_ END AS first_date,
         CASE WHEN ol IS NULL THEN cl ELSE ol END AS last_date,
         CASE WHEN ol IS NOT NULL AND date_diff('day', ol, DATE '2019-06-30') <= 90 AND ol = DATE '2019-06-30'
                   AND (date_diff('day', op, ol) = 0 OR date_diff('day', op, ol) > 90) THEN 1 ELSE 0 END AS is_new,
         CASE WHEN ol IS NOT NULL AND date_diff('day', ol, DATE '2019-06-30') <= 90
                   THEN CASE WHEN ol < DATE '2019-06-30' OR date_diff('day', op, ol) <= 90 THEN 1 ELSE 0 END
              WHEN ol IS NOT NULL THEN 0
              WHEN date_diff('day', cl, DATE '2019-06-30') > 90 THEN 0 ELSE 1 END AS is_retained,
         CASE WHEN ol IS NOT NULL AND date_diff('day', ol, DATE '2019-06-30') <= 90 THEN 0
              WHEN ol IS NOT NULL THEN 1
              WHEN date_diff('day', cl, DATE '2019-06-30') > 90 THEN 1 ELSE 0 END AS is_churned,
         CASE WHEN ol IS NOT NULL AND date_diff('day', ol, DATE '2019-06-30') <= 90
                   THEN CASE WHEN cl IS NOT NULL AND date_diff('day', cl, DATE '2019-06-30') <= 90 THEN 2 ELSE 1 END
              WHEN ol IS NOT NULL
                   THEN CASE WHEN cl IS NULL THEN 1 WHEN date_diff('day', cl, DATE '2019-06-30') <= 90 THEN 3 ELSE 2 END
              ELSE 3 END AS brand_mix,
         CASE WHEN ol IS NULL THEN 0 ELSE 1 END AS ever_own
  FROM j
), may_days AS (SELECT * FROM days WHERE sdate <= DATE '2019-05-31'),
own_days AS (
  SELECT customerid, sdate, lag(sdate) OVER (PARTITION BY customerid ORDER BY sdate) AS prev
  FROM may_days WHERE is_own = 1
), may_new AS (
  SELECT DISTINCT customerid FROM own_days
  WHERE sdate >= DATE '2019-05-01' AND (prev IS NULL OR date_diff('day', prev, sdate) > 90)
), may_latest AS (
  SELECT customerid, max(sdate) FILTER (WHERE is_own = 1) AS o_last,
         max(sdate) FILTER (WHERE is_own = 0) AS c_last
  FROM may_days GROUP BY customerid
), may_labels AS (
  SELECT l.customerid,
         CASE WHEN n.customerid IS NOT NULL THEN 'new'
              WHEN l.o_last IS NOT NULL AND date_diff('day', l.o_last, DATE '2019-05-31') > 90 THEN 'churned'
              WHEN l.o_last IS NULL AND date_diff('day', l.c_last, DATE '2019-05-31') > 90 THEN 'churned'
              ELSE 'retained' END AS label,
         CASE WHEN l.o_last IS NULL THEN 0 ELSE 1 END AS ever_own
  FROM may_latest l LEFT JOIN may_new n ON n.customerid = l.customerid
), sales AS (
  SELECT s.customerid, g.is_own, s.sdate, s.amount FROM sale_fact s JOIN goods g ON g.goodsid = s.goodsid
  WHERE s.sdate <= DATE '2019-06-30'
), win AS (
  SELECT customerid, is_own, sum(amount) AS total FROM sales
  WHERE sdate BETWEEN DATE '2019-03-02' AND DATE '2019-05-31' GROUP BY customerid, is_own
), mon AS (
  SELECT customerid, is_own, sum(amount) AS total FROM sales
  WHERE sdate BETWEEN DATE '2019-05-01' AND DATE '2019-05-31' GROUP BY customerid, is_own
), firsts AS (SELECT customerid, is_own, min(sdate) AS first_day FROM sales GROUP BY customerid, is_own),
newcomers AS (
  SELECT s.customerid, s.is_own, sum(s.amount) AS total FROM sales s
  JOIN firsts f ON f.customerid = s.customerid AND f.is_own = s.is_own AND f.first_day = s.sdate
  WHERE f.first_day >= DATE '2019-06-01' GROUP BY s.customerid, s.is_own
), tiers AS (
  SELECT l.customerid, w.is_own,
         CASE WHEN w.total / 3 < 10000 THEN 1 WHEN w.total / 3 > 10000 AND w.total / 3 < 100000 THEN 2
              WHEN w.total / 3 > 100000 AND w.total / 3 < 1000000 THEN 3 ELSE 4 END AS tier
  FROM may_labels l JOIN win w ON w.customerid = l.customerid WHERE l.label = 'retained'
  UNION ALL
  SELECT l.customerid, m.is_own,
         CASE WHEN m.total < 10000 THEN 1 WHEN m.total > 10000 AND m.total < 100000 THEN 2
              WHEN m.total > 100000 AND m.total < 1000000 THEN 3 ELSE 4 END
  FROM may_labels l JOIN mon m ON m.customerid = l.customerid WHERE l.label = 'new'
  UNION ALL
  SELECT customerid, ever_own, 0 FROM may_labels WHERE label = 'churned'
  UNION ALL
  SELECT customerid, is_own,
         CASE WHEN total < 10000 THEN 1 WHEN total > 10000 AND total < 100000 THEN 2
              WHEN total > 100000 AND total < 1000000 THEN 3 ELSE 4 END
  FROM newcomers
)
SELECT l.customerid, CAST(NULL AS BIGINT) AS accountid, DATE '2019-06-30' AS as_of,
       l.first_date, l.last_date, l.is_new, l.is_retained, l.is_churned, l.brand_mix, l.ever_own,
       CASE WHEN l.is_churned = 1 THEN 0 ELSE t.tier END AS spend_tier,
       coalesce(i.customname, '其他') AS customname, coalesce(i.customtype, '其他') AS customtype,
       coalesce(i.address, '其他') AS address, coalesce(i.contactname, '其他') AS contactname,
       coalesce(i.phone, '其他') AS phonenum, coalesce(i.provincename, '其他') AS provincename,
       coalesce(i.cityname, '其他') AS cityname
FROM labels l JOIN tiers t ON t.customerid = l.customerid AND t.is_own = l.ever_own
LEFT JOIN customer_info i ON i.id = l.customerid
)
, star AS (
  SELECT s.id, s.sdate, s.goodsid, s.customerid, s.accountid, s.productnumber, s.amount, s.is_gift,
         s.pardate, g.goodsname, g.classname, g.vendor, g.is_own, g.competename, g.shortname,
         g.shortvendor, n.is_new, n.is_retained, n.is_churned, n.brand_mix, n.ever_own, n.spend_tier,
         n.customtype, n.provincename, n.cityname, n.last_date
  FROM sale_fact s JOIN snapshot n ON n.customerid = s.customerid JOIN goods g ON g.goodsid = s.goodsid
)
SELECT id, sdate, customerid, goodsid, productnumber, amount FROM star
WHERE pardate = '201906' AND classname = '抗感染' AND is_own = 1
