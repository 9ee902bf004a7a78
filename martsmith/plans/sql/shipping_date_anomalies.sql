-- Counts of order lines with missing, impossible or suspicious dates.
WITH od AS (
  SELECT o_orderkey, MIN(CAST(o_orderdate AS DATE)) AS order_day FROM raw_orders GROUP BY o_orderkey
), l AS (
  SELECT CASE WHEN regexp_matches(NULLIF(regexp_replace(l_shipdate, '^\s+|\s+$', '', 'g'), ''), '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN CAST(try_strptime(substr(NULLIF(regexp_replace(l_shipdate, '^\s+|\s+$', '', 'g'), ''), 1, 10), '%Y-%m-%d') AS DATE) END AS ship, CASE WHEN regexp_matches(NULLIF(regexp_replace(l_commitdate, '^\s+|\s+$', '', 'g'), ''), '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN CAST(try_strptime(substr(NULLIF(regexp_replace(l_commitdate, '^\s+|\s+$', '', 'g'), ''), 1, 10), '%Y-%m-%d') AS DATE) END AS cmt, CASE WHEN regexp_matches(NULLIF(regexp_replace(l_receiptdate, '^\s+|\s+$', '', 'g'), ''), '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN CAST(try_strptime(substr(NULLIF(regexp_replace(l_receiptdate, '^\s+|\s+$', '', 'g'), ''), 1, 10), '%Y-%m-%d') AS DATE) END AS rcpt,
    od.order_day, od.o_orderkey IS NOT NULL AS known
  FROM raw_lineitem LEFT JOIN od ON raw_lineitem.l_orderkey = od.o_orderkey
)
SELECT 'missing_date' AS anomaly, CAST(COUNT(*) FILTER (WHERE ship IS NULL OR cmt IS NULL OR rcpt IS NULL) AS BIGINT) AS lines FROM l
UNION ALL SELECT 'receipt_before_ship', CAST(COUNT(*) FILTER (WHERE rcpt < ship) AS BIGINT) FROM l
UNION ALL SELECT 'commit_before_order', CAST(COUNT(*) FILTER (WHERE cmt < order_day) AS BIGINT) FROM l
UNION ALL SELECT 'ship_before_order', CAST(COUNT(*) FILTER (WHERE ship < order_day) AS BIGINT) FROM l
UNION ALL SELECT 'unknown_order', CAST(COUNT(*) FILTER (WHERE NOT known) AS BIGINT) FROM l
