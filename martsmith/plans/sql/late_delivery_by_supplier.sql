-- Per supplier: lines with commit and receipt dates, late lines, share and days late.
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
rs AS (
  SELECT s_suppkey, CASE WHEN MIN(s_nationkey) = MAX(s_nationkey) THEN MIN(s_nationkey) END AS s_nationkey
  FROM cs GROUP BY s_suppkey
),
sn AS (
  SELECT rs.s_suppkey, n.n_name FROM rs JOIN raw_nation n ON rs.s_nationkey = n.n_nationkey
)

SELECT cl.l_suppkey, sn.n_name, CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(COUNT(*) FILTER (WHERE l_receiptdate > l_commitdate) AS BIGINT) AS late_lines,
  COUNT(*) FILTER (WHERE l_receiptdate > l_commitdate) / COUNT(*) AS late_share,
  AVG(date_diff('day', l_commitdate, l_receiptdate)) FILTER (WHERE l_receiptdate > l_commitdate) AS avg_days_late
FROM cl LEFT JOIN sn ON cl.l_suppkey = sn.s_suppkey
WHERE l_commitdate IS NOT NULL AND l_receiptdate IS NOT NULL
GROUP BY 1, 2
