-- Supplier balance mart per region and nation.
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
