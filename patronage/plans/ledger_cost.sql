-- Cost per ERP sale line from sale-settlement ledger entries, summed per
-- settlement line and then per sale line.
WITH per_settlement AS (
  SELECT saledtlid, sourceid,
         sum(CASE WHEN comefrom = 4 THEN -(creditqty * unitprice) ELSE creditqty * unitprice END) AS cost
  FROM erp_ledger WHERE summary = ' 销售结算'
  GROUP BY saledtlid, sourceid
)
SELECT saledtlid, CAST(sum(cost) AS DECIMAL(38,4)) AS cost
FROM per_settlement GROUP BY saledtlid
