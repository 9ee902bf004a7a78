-- Per supplier nation, parts holding more than 0.1% of the nation's stock value.
WITH cps AS (
SELECT DISTINCT
  ps_partkey,
  ps_suppkey,
  ps_availqty,
  ps_supplycost,
  NULLIF(regexp_replace(ps_comment, '^\s+|\s+$', '', 'g'), '') AS ps_comment
FROM raw_partsupp
WHERE ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL
),
cs AS (
SELECT DISTINCT
  s_suppkey,
  NULLIF(regexp_replace(s_name, '^\s+|\s+$', '', 'g'), '') AS s_name,
  NULLIF(regexp_replace(s_address, '^\s+|\s+$', '', 'g'), '') AS s_address,
  s_nationkey,
  NULLIF(regexp_replace(s_phone, '^\s+|\s+$', '', 'g'), '') AS s_phone,
  s_acctbal,
  NULLIF(regexp_replace(s_comment, '^\s+|\s+$', '', 'g'), '') AS s_comment
FROM raw_supplier
WHERE s_suppkey IS NOT NULL
),
rs AS (
  SELECT s_suppkey, CASE WHEN MIN(s_nationkey) = MAX(s_nationkey) THEN MIN(s_nationkey) END AS s_nationkey
  FROM cs GROUP BY s_suppkey
)
,
o AS (
  SELECT n.n_name, ps_partkey, CAST(ps_availqty * ps_supplycost AS DECIMAL(20,2)) AS v
  FROM cps JOIN rs ON cps.ps_suppkey = rs.s_suppkey JOIN raw_nation n ON rs.s_nationkey = n.n_nationkey
  WHERE ps_supplycost IS NOT NULL
), p AS (SELECT n_name, ps_partkey, CAST(SUM(v) AS DOUBLE) AS value FROM o GROUP BY 1, 2),
t AS (SELECT n_name, CAST(SUM(v) AS DOUBLE) AS nv FROM o GROUP BY 1)
SELECT p.n_name, p.ps_partkey, p.value, p.value / t.nv AS share
FROM p JOIN t ON p.n_name = t.n_name WHERE p.value > 0.001 * t.nv
