-- Rows loaded per entity: staging copies and cleaned core rows.
SELECT 'region' AS entity, CAST((SELECT COUNT(*) FROM raw_region) AS BIGINT) AS staging_rows, CAST((SELECT COUNT(*) FROM raw_region) AS BIGINT) AS core_rows
UNION ALL
SELECT 'nation' AS entity, CAST((SELECT COUNT(*) FROM raw_nation) AS BIGINT) AS staging_rows, CAST((SELECT COUNT(*) FROM raw_nation) AS BIGINT) AS core_rows
UNION ALL
SELECT 'customer' AS entity, CAST((SELECT COUNT(*) FROM raw_customer) AS BIGINT) AS staging_rows, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT
  c_custkey,
  NULLIF(regexp_replace(c_name, '^\s+|\s+$', '', 'g'), '') AS c_name,
  NULLIF(regexp_replace(c_address, '^\s+|\s+$', '', 'g'), '') AS c_address,
  c_nationkey,
  NULLIF(regexp_replace(c_phone, '^\s+|\s+$', '', 'g'), '') AS c_phone,
  c_acctbal,
  CASE WHEN upper(NULLIF(regexp_replace(c_mktsegment, '^\s+|\s+$', '', 'g'), '')) IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'HOUSEHOLD', 'MACHINERY') THEN upper(NULLIF(regexp_replace(c_mktsegment, '^\s+|\s+$', '', 'g'), '')) END AS c_mktsegment,
  NULLIF(regexp_replace(c_comment, '^\s+|\s+$', '', 'g'), '') AS c_comment
FROM raw_customer
WHERE c_custkey IS NOT NULL)) AS BIGINT) AS core_rows
UNION ALL
SELECT 'supplier' AS entity, CAST((SELECT COUNT(*) FROM raw_supplier) AS BIGINT) AS staging_rows, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT
  s_suppkey,
  NULLIF(regexp_replace(s_name, '^\s+|\s+$', '', 'g'), '') AS s_name,
  NULLIF(regexp_replace(s_address, '^\s+|\s+$', '', 'g'), '') AS s_address,
  s_nationkey,
  NULLIF(regexp_replace(s_phone, '^\s+|\s+$', '', 'g'), '') AS s_phone,
  s_acctbal,
  NULLIF(regexp_replace(s_comment, '^\s+|\s+$', '', 'g'), '') AS s_comment
FROM raw_supplier
WHERE s_suppkey IS NOT NULL)) AS BIGINT) AS core_rows
UNION ALL
SELECT 'part' AS entity, CAST((SELECT COUNT(*) FROM raw_part) AS BIGINT) AS staging_rows, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT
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
WHERE p_partkey IS NOT NULL)) AS BIGINT) AS core_rows
UNION ALL
SELECT 'partsupp' AS entity, CAST((SELECT COUNT(*) FROM raw_partsupp) AS BIGINT) AS staging_rows, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT
  ps_partkey,
  ps_suppkey,
  ps_availqty,
  ps_supplycost,
  NULLIF(regexp_replace(ps_comment, '^\s+|\s+$', '', 'g'), '') AS ps_comment
FROM raw_partsupp
WHERE ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL)) AS BIGINT) AS core_rows
UNION ALL
SELECT 'orders' AS entity, CAST((SELECT COUNT(*) FROM raw_orders) AS BIGINT) AS staging_rows, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT
  o_orderkey,
  o_custkey,
  CASE WHEN upper(NULLIF(regexp_replace(o_orderstatus, '^\s+|\s+$', '', 'g'), '')) IN ('F', 'O', 'P') THEN upper(NULLIF(regexp_replace(o_orderstatus, '^\s+|\s+$', '', 'g'), '')) END AS o_orderstatus,
  o_totalprice,
  CAST(o_orderdate AS DATE) AS o_orderdate,
  CASE WHEN upper(NULLIF(regexp_replace(o_orderpriority, '^\s+|\s+$', '', 'g'), '')) IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW') THEN upper(NULLIF(regexp_replace(o_orderpriority, '^\s+|\s+$', '', 'g'), '')) END AS o_orderpriority,
  NULLIF(regexp_replace(o_clerk, '^\s+|\s+$', '', 'g'), '') AS o_clerk,
  o_shippriority,
  NULLIF(regexp_replace(o_comment, '^\s+|\s+$', '', 'g'), '') AS o_comment
FROM raw_orders
WHERE o_orderkey IS NOT NULL)) AS BIGINT) AS core_rows
UNION ALL
SELECT 'lineitem' AS entity, CAST((SELECT COUNT(*) FROM raw_lineitem) AS BIGINT) AS staging_rows, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT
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
WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL)) AS BIGINT) AS core_rows
