-- Per ship day: lines and quantity (a single micro-batch drops no row as late).
SELECT ship_day, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(CAST(l_quantity AS DECIMAL(20,2))) AS DOUBLE) AS quantity
FROM (SELECT CASE WHEN regexp_matches(NULLIF(regexp_replace(l_shipdate, '^\s+|\s+$', '', 'g'), ''), '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN CAST(try_strptime(substr(NULLIF(regexp_replace(l_shipdate, '^\s+|\s+$', '', 'g'), ''), 1, 10), '%Y-%m-%d') AS DATE) END AS ship_day, l_quantity FROM raw_lineitem)
WHERE ship_day IS NOT NULL GROUP BY ship_day
