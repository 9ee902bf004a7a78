-- Net revenue from supplier nation to customer nation per order year.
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
co AS (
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
ro AS (
  SELECT o_orderkey, CASE WHEN MIN(o_custkey) = MAX(o_custkey) THEN MIN(o_custkey) END AS o_custkey, CASE WHEN MIN(o_orderdate) = MAX(o_orderdate) THEN MIN(o_orderdate) END AS o_orderdate, CASE WHEN MIN(o_totalprice) = MAX(o_totalprice) THEN MIN(o_totalprice) END AS o_totalprice, CASE WHEN MIN(o_orderpriority) = MAX(o_orderpriority) THEN MIN(o_orderpriority) END AS o_orderpriority, CASE WHEN MIN(o_orderstatus) = MAX(o_orderstatus) THEN MIN(o_orderstatus) END AS o_orderstatus
  FROM co GROUP BY o_orderkey
),
rc AS (
  SELECT c_custkey, CASE WHEN MIN(c_nationkey) = MAX(c_nationkey) THEN MIN(c_nationkey) END AS c_nationkey, CASE WHEN MIN(c_mktsegment) = MAX(c_mktsegment) THEN MIN(c_mktsegment) END AS c_mktsegment
  FROM cc GROUP BY c_custkey
),
rs AS (
  SELECT s_suppkey, CASE WHEN MIN(s_nationkey) = MAX(s_nationkey) THEN MIN(s_nationkey) END AS s_nationkey
  FROM cs GROUP BY s_suppkey
),
ocn AS (
  SELECT ro.o_orderkey, ro.o_orderdate, n.n_name, n.n_regionkey
  FROM ro JOIN rc ON ro.o_custkey = rc.c_custkey JOIN raw_nation n ON rc.c_nationkey = n.n_nationkey
  WHERE ro.o_custkey IS NOT NULL AND ro.o_orderdate IS NOT NULL
),
sn AS (
  SELECT rs.s_suppkey, n.n_name FROM rs JOIN raw_nation n ON rs.s_nationkey = n.n_nationkey
)

SELECT sn.n_name AS supplier_nation, ocn.n_name AS customer_nation, CAST(year(ocn.o_orderdate) AS INTEGER) AS order_year,
  CAST(SUM(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(22,4))) AS DOUBLE) AS revenue, CAST(COUNT(*) AS BIGINT) AS lines
FROM cl JOIN ocn ON cl.l_orderkey = ocn.o_orderkey JOIN sn ON cl.l_suppkey = sn.s_suppkey
GROUP BY 1, 2, 3
