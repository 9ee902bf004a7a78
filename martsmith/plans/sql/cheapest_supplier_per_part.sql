-- Per part, the suppliers offering it at the lowest supply cost.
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
,
o AS (SELECT * FROM cps WHERE ps_supplycost IS NOT NULL),
b AS (SELECT ps_partkey, MIN(ps_supplycost) AS c, CAST(COUNT(*) AS BIGINT) AS offers FROM o GROUP BY 1)
SELECT DISTINCT o.ps_partkey, o.ps_suppkey, o.ps_supplycost, b.offers
FROM o JOIN b ON o.ps_partkey = b.ps_partkey AND o.ps_supplycost = b.c
