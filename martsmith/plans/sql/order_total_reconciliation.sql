-- Stated order totals against totals recomputed from distinct lines.
WITH lines AS (
  SELECT *, (l_extendedprice IS NOT NULL AND l_discount IS NOT NULL AND l_tax IS NOT NULL) AS usable
  FROM (SELECT DISTINCT * FROM raw_lineitem)
), per_order AS (
  SELECT l_orderkey,
    ROUND(SUM(CASE WHEN usable THEN CAST(l_extendedprice * (1 - l_discount) * (1 + l_tax) AS DECIMAL(24,6)) END), 2) AS total,
    CAST(COUNT(*) FILTER (WHERE usable) AS BIGINT) AS lines_used,
    CAST(COUNT(*) FILTER (WHERE NOT usable) AS BIGINT) AS lines_skipped
  FROM lines GROUP BY l_orderkey
), stated AS (
  SELECT DISTINCT o_orderkey, o_totalprice FROM raw_orders
  WHERE o_orderkey IS NOT NULL AND o_totalprice IS NOT NULL
)
SELECT s.o_orderkey, s.o_totalprice, CAST(p.total AS DOUBLE) AS line_total, p.lines_used, p.lines_skipped,
  CAST(CAST(s.o_totalprice AS DECIMAL(20,2)) - p.total AS DOUBLE) AS difference,
  (p.lines_skipped = 0 AND COALESCE(ABS(CAST(s.o_totalprice AS DECIMAL(20,2)) - p.total) < 0.005, false)) AS matches
FROM stated s JOIN per_order p ON s.o_orderkey = p.l_orderkey
