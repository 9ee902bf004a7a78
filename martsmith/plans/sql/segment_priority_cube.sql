-- Orders and value per segment and priority with all subtotals.
WITH co AS (
SELECT DISTINCT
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
WHERE o_orderkey IS NOT NULL
),
cc AS (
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
),
ro AS (
  SELECT o_orderkey, CASE WHEN MIN(o_custkey) = MAX(o_custkey) THEN MIN(o_custkey) END AS o_custkey, CASE WHEN MIN(o_orderdate) = MAX(o_orderdate) THEN MIN(o_orderdate) END AS o_orderdate, CASE WHEN MIN(o_totalprice) = MAX(o_totalprice) THEN MIN(o_totalprice) END AS o_totalprice, CASE WHEN MIN(o_orderpriority) = MAX(o_orderpriority) THEN MIN(o_orderpriority) END AS o_orderpriority, CASE WHEN MIN(o_orderstatus) = MAX(o_orderstatus) THEN MIN(o_orderstatus) END AS o_orderstatus
  FROM co GROUP BY o_orderkey
),
rc AS (
  SELECT c_custkey, CASE WHEN MIN(c_nationkey) = MAX(c_nationkey) THEN MIN(c_nationkey) END AS c_nationkey, CASE WHEN MIN(c_mktsegment) = MAX(c_mktsegment) THEN MIN(c_mktsegment) END AS c_mktsegment
  FROM cc GROUP BY c_custkey
)

SELECT rc.c_mktsegment, ro.o_orderpriority,
  GROUPING(rc.c_mktsegment) = 1 AS all_segments, GROUPING(ro.o_orderpriority) = 1 AS all_priorities,
  CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(CAST(ro.o_totalprice AS DECIMAL(20,2))) AS DOUBLE) AS total_value
FROM ro LEFT JOIN rc ON ro.o_custkey = rc.c_custkey
WHERE ro.o_custkey IS NOT NULL
GROUP BY CUBE (rc.c_mktsegment, ro.o_orderpriority)
