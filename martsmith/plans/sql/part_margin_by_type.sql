-- Per cleaned part type: offers, average price, cost and margin.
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
cp AS (
SELECT DISTINCT
  p_partkey,
  NULLIF(regexp_replace(p_name, '^\s+|\s+$', '', 'g'), '') AS p_name,
  NULLIF(regexp_replace(p_mfgr, '^\s+|\s+$', '', 'g'), '') AS p_mfgr,
  NULLIF(regexp_replace(p_brand, '^\s+|\s+$', '', 'g'), '') AS p_brand,
  upper(regexp_replace(NULLIF(regexp_replace(p_type, '^\s+|\s+$', '', 'g'), ''), '\s+', ' ', 'g')) AS p_type,
  p_size,
  upper(regexp_replace(NULLIF(regexp_replace(p_container, '^\s+|\s+$', '', 'g'), ''), '\s+', ' ', 'g')) AS p_container,
  p_retailprice,
  NULLIF(regexp_replace(p_comment, '^\s+|\s+$', '', 'g'), '') AS p_comment
FROM raw_part
WHERE p_partkey IS NOT NULL
)

SELECT p_type, CAST(COUNT(*) AS BIGINT) AS offers, ROUND(CAST(SUM(CAST(p_retailprice AS DECIMAL(20,2))) AS DOUBLE) / COUNT(p_retailprice), 10) AS avg_retailprice, ROUND(CAST(SUM(CAST(ps_supplycost AS DECIMAL(20,2))) AS DOUBLE) / COUNT(ps_supplycost), 10) AS avg_supplycost,
  ROUND(CAST(SUM(CAST(p_retailprice AS DECIMAL(20,2)) - CAST(ps_supplycost AS DECIMAL(20,2))) AS DOUBLE) / COUNT(p_retailprice - ps_supplycost), 10) AS avg_margin
FROM cps JOIN cp ON cps.ps_partkey = cp.p_partkey GROUP BY 1
