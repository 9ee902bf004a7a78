-- Monthly orders mart over orders left-joined to customer and nation.
SELECT
  strftime(CAST(o.o_orderdate AS DATE), '%Y-%m') AS o_month,
  n.n_name,
  o.o_orderpriority,
  CAST(COUNT(*) AS BIGINT) AS orders_count,
  ROUND(CAST(SUM(CAST(o.o_totalprice AS DECIMAL(20,2))) AS DOUBLE) / COUNT(o.o_totalprice), 10) AS avg_order_price,
  CAST(SUM(CAST(o.o_totalprice AS DECIMAL(20,2))) AS DOUBLE) AS sum_order_price,
  MIN(o.o_totalprice) AS min_order_price,
  MAX(o.o_totalprice) AS max_order_price,
  CAST(COUNT(*) FILTER (WHERE o.o_orderstatus = 'F') AS BIGINT) AS f_order_status,
  CAST(COUNT(*) FILTER (WHERE o.o_orderstatus = 'O') AS BIGINT) AS o_order_status,
  CAST(COUNT(*) FILTER (WHERE o.o_orderstatus = 'P') AS BIGINT) AS p_order_status
FROM raw_orders o
LEFT JOIN raw_customer c ON o.o_custkey = c.c_custkey
LEFT JOIN raw_nation n ON c.c_nationkey = n.n_nationkey
GROUP BY 1, 2, 3
