-- Customer balance mart per region, nation and raw segment text.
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
