-- For every order: the same customer's previous order and the days since it.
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
ro AS (
  SELECT o_orderkey, CASE WHEN MIN(o_custkey) = MAX(o_custkey) THEN MIN(o_custkey) END AS o_custkey, CASE WHEN MIN(o_orderdate) = MAX(o_orderdate) THEN MIN(o_orderdate) END AS o_orderdate, CASE WHEN MIN(o_totalprice) = MAX(o_totalprice) THEN MIN(o_totalprice) END AS o_totalprice, CASE WHEN MIN(o_orderpriority) = MAX(o_orderpriority) THEN MIN(o_orderpriority) END AS o_orderpriority, CASE WHEN MIN(o_orderstatus) = MAX(o_orderstatus) THEN MIN(o_orderstatus) END AS o_orderstatus
  FROM co GROUP BY o_orderkey
)

SELECT o_orderkey, o_custkey, o_orderdate,
  LAG(o_orderkey) OVER w AS prev_orderkey,
  CAST(date_diff('day', LAG(o_orderdate) OVER w, o_orderdate) AS INTEGER) AS gap_days
FROM ro WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
WINDOW w AS (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey)
