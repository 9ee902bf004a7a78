-- One row per published mart with the rows written.
SELECT 'lineitems' AS mart, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
WITH l AS (
  SELECT *,
    CASE WHEN regexp_matches(l_shipdate, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
         THEN CAST(try_strptime(substr(l_shipdate, 1, 10), '%Y-%m-%d') AS DATE) END AS ship_day,
    CASE WHEN regexp_matches(l_receiptdate, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
         THEN CAST(try_strptime(substr(l_receiptdate, 1, 10), '%Y-%m-%d') AS DATE) END AS receipt_day
  FROM raw_lineitem
)
SELECT
  l_orderkey,
  CAST(COUNT(*) AS BIGINT) AS count,
  CAST(SUM(CAST(l_extendedprice AS DECIMAL(20,2))) AS DOUBLE) AS sum_extendprice,
  quantile_disc(l_discount, 0.5) AS mean_discount,
  ROUND(CAST(SUM(CAST(l_tax AS DECIMAL(20,2))) AS DOUBLE) / COUNT(l_tax), 10) AS mean_tax,
  AVG(date_diff('day', ship_day, receipt_day)) AS delivery_days,
  CAST(COUNT(*) FILTER (WHERE l_returnflag = 'A') AS BIGINT) AS a_return_flags,
  CAST(COUNT(*) FILTER (WHERE l_returnflag = 'R') AS BIGINT) AS r_return_flags,
  CAST(COUNT(*) FILTER (WHERE l_returnflag = 'N') AS BIGINT) AS n_return_flags
FROM l
GROUP BY l_orderkey

)
UNION ALL
SELECT 'orders' AS mart, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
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

)
UNION ALL
SELECT 'customers' AS mart, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
SELECT
  r.r_name, n.n_name, c.c_mktsegment,
  CAST(COUNT(DISTINCT c.c_custkey) AS BIGINT) AS unique_customers_count,
  ROUND(CAST(SUM(CAST(c.c_acctbal AS DECIMAL(20,2))) AS DOUBLE) / COUNT(c.c_acctbal), 10) AS avg_acctbal,
  quantile_disc(c.c_acctbal, 0.5) AS mean_acctbal,
  MIN(c.c_acctbal) AS min_acctbal,
  MAX(c.c_acctbal) AS max_acctbal
FROM raw_customer c
JOIN raw_nation n ON c.c_nationkey = n.n_nationkey
JOIN raw_region r ON n.n_regionkey = r.r_regionkey
GROUP BY 1, 2, 3

)
UNION ALL
SELECT 'suppliers' AS mart, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
SELECT
  r.r_name, n.n_name,
  CAST(COUNT(DISTINCT s.s_suppkey) AS BIGINT) AS unique_supplers_count,
  ROUND(CAST(SUM(CAST(s.s_acctbal AS DECIMAL(20,2))) AS DOUBLE) / COUNT(s.s_acctbal), 10) AS avg_acctbal,
  quantile_disc(s.s_acctbal, 0.5) AS mean_acctbal,
  MIN(s.s_acctbal) AS min_acctbal,
  MAX(s.s_acctbal) AS max_acctbal
FROM raw_supplier s
JOIN raw_nation n ON s.s_nationkey = n.n_nationkey
JOIN raw_region r ON n.n_regionkey = r.r_regionkey
GROUP BY 1, 2

)
UNION ALL
SELECT 'part' AS mart, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
SELECT
  n.n_name, p.p_type, p.p_container,
  CAST(COUNT(p.p_partkey) AS BIGINT) AS parts_count,
  ROUND(CAST(SUM(CAST(p.p_retailprice AS DECIMAL(20,2))) AS DOUBLE) / COUNT(p.p_retailprice), 10) AS avg_retailprice,
  CAST(SUM(p.p_size) AS BIGINT) AS size,
  quantile_disc(p.p_retailprice, 0.5) AS mean_retailprice,
  MIN(p.p_retailprice) AS min_retailprice,
  MAX(p.p_retailprice) AS max_retailprice,
  ROUND(CAST(SUM(CAST(ps.ps_supplycost AS DECIMAL(20,2))) AS DOUBLE) / COUNT(ps.ps_supplycost), 10) AS avg_supplycost,
  quantile_disc(ps.ps_supplycost, 0.5) AS mean_supplycost,
  MIN(ps.ps_supplycost) AS min_supplycost,
  MAX(ps.ps_supplycost) AS max_supplycost
FROM raw_part p
JOIN raw_partsupp ps ON p.p_partkey = ps.ps_partkey
JOIN raw_supplier s ON ps.ps_suppkey = s.s_suppkey
JOIN raw_nation n ON s.s_nationkey = n.n_nationkey
GROUP BY 1, 2, 3

)
