-- Exact account balance deciles per cleaned market segment.
WITH cc AS (
SELECT DISTINCT
  c_custkey,
  NULLIF(regexp_replace(c_name, '^\s+|\s+$', '', 'g'), '') AS c_name,
  NULLIF(regexp_replace(c_address, '^\s+|\s+$', '', 'g'), '') AS c_address,
  c_nationkey,
  NULLIF(regexp_replace(c_phone, '^\s+|\s+$', '', 'g'), '') AS c_phone,
  c_acctbal,
  CASE WHEN upper(NULLIF(regexp_replace(c_mktsegment, '^\s+|\s+$', '', 'g'), '')) IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'HOUSEHOLD', 'MACHINERY') THEN upper(NULLIF(regexp_replace(c_mktsegment, '^\s+|\s+$', '', 'g'), '')) END AS c_mktsegment,
  NULLIF(regexp_replace(c_comment, '^\s+|\s+$', '', 'g'), '') AS c_comment
FROM raw_customer
WHERE c_custkey IS NOT NULL
)
,
c AS (
  SELECT c_mktsegment, c_acctbal,
    COUNT(*) OVER (PARTITION BY c_mktsegment ORDER BY c_acctbal RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
    COUNT(*) OVER (PARTITION BY c_mktsegment) AS n
  FROM cc WHERE c_acctbal IS NOT NULL
), d AS (SELECT CAST(unnest(range(1, 10)) AS INTEGER) AS decile)
SELECT c_mktsegment, decile, MIN(c_acctbal) AS value, CAST(MAX(n) AS BIGINT) AS "values"
FROM c JOIN d ON c.cum * 10 >= d.decile * c.n
GROUP BY 1, 2
