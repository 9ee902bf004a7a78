-- Per supplier: offers, distinct parts and stock value at supply cost.
WITH cps AS (
SELECT DISTINCT
  ps_partkey,
  ps_suppkey,
  ps_availqty,
  ps_supplycost,
  NULLIF(regexp_replace(ps_comment, '^\s+|\s+$', '', 'g'), '') AS ps_comment
FROM raw_partsupp
WHERE ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL
)

SELECT ps_suppkey, CAST(COUNT(*) AS BIGINT) AS offers, CAST(COUNT(DISTINCT ps_partkey) AS BIGINT) AS parts,
  CAST(SUM(CAST(ps_availqty * ps_supplycost AS DECIMAL(20,2))) AS DOUBLE) AS stock_value
FROM cps GROUP BY 1
