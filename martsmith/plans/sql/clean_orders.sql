-- Cleaned orders rows: trimmed text, normalized codes, keyless rows and exact repeats removed.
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
