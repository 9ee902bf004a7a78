-- Per ship month: total and promotional net revenue and the promo share in percent.
WITH cl AS (
SELECT DISTINCT
  l_orderkey,
  l_partkey,
  l_suppkey,
  l_linenumber,
  l_quantity,
  l_extendedprice,
  l_discount,
  l_tax,
  CASE WHEN upper(NULLIF(regexp_replace(l_returnflag, '^\s+|\s+$', '', 'g'), '')) IN ('A', 'R', 'N') THEN upper(NULLIF(regexp_replace(l_returnflag, '^\s+|\s+$', '', 'g'), '')) END AS l_returnflag,
  CASE WHEN upper(NULLIF(regexp_replace(l_linestatus, '^\s+|\s+$', '', 'g'), '')) IN ('F', 'O') THEN upper(NULLIF(regexp_replace(l_linestatus, '^\s+|\s+$', '', 'g'), '')) END AS l_linestatus,
  CASE WHEN regexp_matches(NULLIF(regexp_replace(l_shipdate, '^\s+|\s+$', '', 'g'), ''), '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN CAST(try_strptime(substr(NULLIF(regexp_replace(l_shipdate, '^\s+|\s+$', '', 'g'), ''), 1, 10), '%Y-%m-%d') AS DATE) END AS l_shipdate,
  CASE WHEN regexp_matches(NULLIF(regexp_replace(l_commitdate, '^\s+|\s+$', '', 'g'), ''), '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN CAST(try_strptime(substr(NULLIF(regexp_replace(l_commitdate, '^\s+|\s+$', '', 'g'), ''), 1, 10), '%Y-%m-%d') AS DATE) END AS l_commitdate,
  CASE WHEN regexp_matches(NULLIF(regexp_replace(l_receiptdate, '^\s+|\s+$', '', 'g'), ''), '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN CAST(try_strptime(substr(NULLIF(regexp_replace(l_receiptdate, '^\s+|\s+$', '', 'g'), ''), 1, 10), '%Y-%m-%d') AS DATE) END AS l_receiptdate,
  upper(NULLIF(regexp_replace(l_shipinstruct, '^\s+|\s+$', '', 'g'), '')) AS l_shipinstruct,
  upper(NULLIF(regexp_replace(l_shipmode, '^\s+|\s+$', '', 'g'), '')) AS l_shipmode,
  NULLIF(regexp_replace(l_comment, '^\s+|\s+$', '', 'g'), '') AS l_comment
FROM raw_lineitem
WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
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
),
rp AS (
  SELECT p_partkey, CASE WHEN MIN(p_type) = MAX(p_type) THEN MIN(p_type) END AS p_type
  FROM cp GROUP BY p_partkey
)
,
m AS (
  SELECT strftime(l_shipdate, '%Y-%m') AS ship_month, CAST(SUM(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(22,4))) AS DOUBLE) AS total_revenue,
    CAST(SUM(CASE WHEN starts_with(rp.p_type, 'PROMO') THEN CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(22,4)) ELSE 0 END) AS DOUBLE) AS promo_revenue
  FROM cl LEFT JOIN rp ON cl.l_partkey = rp.p_partkey
  WHERE l_shipdate IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL GROUP BY 1
)
SELECT ship_month, total_revenue, promo_revenue,
  CASE WHEN total_revenue <> 0 THEN 100.0 * promo_revenue / total_revenue END AS promo_share
FROM m
