-- Per ship mode and receipt year: late lines of urgent/high orders and of others.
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
ro AS (
  SELECT o_orderkey, CASE WHEN MIN(o_custkey) = MAX(o_custkey) THEN MIN(o_custkey) END AS o_custkey, CASE WHEN MIN(o_orderdate) = MAX(o_orderdate) THEN MIN(o_orderdate) END AS o_orderdate, CASE WHEN MIN(o_totalprice) = MAX(o_totalprice) THEN MIN(o_totalprice) END AS o_totalprice, CASE WHEN MIN(o_orderpriority) = MAX(o_orderpriority) THEN MIN(o_orderpriority) END AS o_orderpriority, CASE WHEN MIN(o_orderstatus) = MAX(o_orderstatus) THEN MIN(o_orderstatus) END AS o_orderstatus
  FROM co GROUP BY o_orderkey
)

SELECT l_shipmode, CAST(year(l_receiptdate) AS INTEGER) AS receipt_year,
  CAST(COUNT(*) FILTER (WHERE ro.o_orderpriority IN ('1-URGENT', '2-HIGH')) AS BIGINT) AS high_lines,
  CAST(COUNT(*) FILTER (WHERE ro.o_orderpriority NOT IN ('1-URGENT', '2-HIGH')) AS BIGINT) AS low_lines
FROM cl JOIN ro ON cl.l_orderkey = ro.o_orderkey
WHERE l_shipdate < l_commitdate AND l_receiptdate > l_commitdate AND ro.o_orderpriority IS NOT NULL
GROUP BY 1, 2
