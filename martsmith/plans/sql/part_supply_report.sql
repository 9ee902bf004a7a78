-- Part supply mart over part-supplier offers in the supplier's nation.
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
