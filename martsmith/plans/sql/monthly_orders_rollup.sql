-- Monthly orders with month-nation, month and grand subtotals.
WITH j AS (
  SELECT strftime(CAST(o.o_orderdate AS DATE), '%Y-%m') AS o_month, n.n_name, o.o_orderpriority, o.o_totalprice, o.o_orderstatus
  FROM raw_orders o LEFT JOIN raw_customer c ON o.o_custkey = c.c_custkey LEFT JOIN raw_nation n ON c.c_nationkey = n.n_nationkey
)
SELECT CAST(CASE GROUPING_ID(o_month, n_name, o_orderpriority) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
  o_month, n_name, o_orderpriority, CAST(COUNT(*) AS BIGINT) AS orders_count, CAST(SUM(CAST(o_totalprice AS DECIMAL(20,2))) AS DOUBLE) AS sum_order_price,
  CAST(COUNT(*) FILTER (WHERE o_orderstatus = 'F') AS BIGINT) AS f_order_status
FROM j GROUP BY ROLLUP (o_month, n_name, o_orderpriority)
