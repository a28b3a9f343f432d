-- Daily labels at 2019-06-30 in the account scope, "retained" by rule per branch:
-- 'nightly' when the competitor side is active, 'active' otherwise.
WITH days AS (
  SELECT DISTINCT s.customerid, s.accountid, g.is_own, s.sdate
  FROM sale_fact s JOIN goods g ON s.goodsid = g.goodsid WHERE s.sdate <= DATE '2019-06-30'
), st AS (
  SELECT customerid, accountid, is_own, min(sdate) AS f, max(sdate) AS l, max(sdate, 2) AS top2
  FROM days GROUP BY customerid, accountid, is_own
), j AS (
  SELECT k.customerid, k.accountid, o.f AS of_, o.l AS ol,
         CASE WHEN len(o.top2) = 2 THEN o.top2[2] ELSE o.top2[1] END AS op,
         c.f AS cf, c.l AS cl, CASE WHEN len(c.top2) = 2 THEN c.top2[2] ELSE c.top2[1] END AS cp
  FROM (SELECT DISTINCT customerid, accountid FROM st) k
  LEFT JOIN st o ON o.customerid = k.customerid AND o.accountid = k.accountid AND o.is_own = 1
  LEFT JOIN st c ON c.customerid = k.customerid AND c.accountid = k.accountid AND c.is_own = 0
), f AS (
  SELECT *, ol IS NOT NULL AND date_diff('day', ol, DATE '2019-06-30') <= 90 AS own_active,
         cl IS NOT NULL AND date_diff('day', cl, DATE '2019-06-30') <= 90 AS comp_active,
         date_diff('day', op, ol) AS gap
  FROM j
)
SELECT customerid, accountid, DATE '2019-06-30' AS as_of,
       CASE WHEN ol IS NULL THEN cf ELSE of_ END AS first_date,
       CASE WHEN ol IS NULL THEN cp ELSE op END AS prev_date,
       CASE WHEN ol IS NULL THEN cl ELSE ol END AS last_date,
       CASE WHEN own_active AND ol = DATE '2019-06-30' AND (gap = 0 OR gap > 90) THEN 1 ELSE 0 END AS is_new,
       CASE WHEN own_active AND comp_active THEN CASE WHEN ol < DATE '2019-06-30' OR gap <= 90 THEN 1 ELSE 0 END
            WHEN own_active THEN 1
            WHEN ol IS NOT NULL THEN 0
            WHEN date_diff('day', cl, DATE '2019-06-30') > 90 THEN 0 ELSE 1 END AS is_retained,
       CASE WHEN own_active THEN 0 WHEN ol IS NOT NULL THEN 1
            WHEN date_diff('day', cl, DATE '2019-06-30') > 90 THEN 1 ELSE 0 END AS is_churned,
       CASE WHEN own_active THEN CASE WHEN comp_active THEN 2 ELSE 1 END
            WHEN ol IS NOT NULL THEN CASE WHEN cl IS NULL THEN 1 WHEN comp_active THEN 3 ELSE 2 END
            ELSE 3 END AS brand_mix,
       CASE WHEN ol IS NULL THEN 0 ELSE 1 END AS ever_own
FROM f
