-- Per raw table: rows, distinct rows, distinct, repeated and conflicting keys.
SELECT 'raw_region' AS table_name, CAST(SUM(r) AS BIGINT) AS rows, CAST(SUM(v) AS BIGINT) AS distinct_rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
  CAST(COUNT(*) FILTER (WHERE r > 1) AS BIGINT) AS repeated_keys, CAST(COUNT(*) FILTER (WHERE v > 1) AS BIGINT) AS conflicting_keys
FROM (SELECT r_regionkey, SUM(n) AS r, COUNT(*) AS v FROM (SELECT *, COUNT(*) AS n FROM raw_region GROUP BY ALL) GROUP BY r_regionkey)
UNION ALL
SELECT 'raw_nation' AS table_name, CAST(SUM(r) AS BIGINT) AS rows, CAST(SUM(v) AS BIGINT) AS distinct_rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
  CAST(COUNT(*) FILTER (WHERE r > 1) AS BIGINT) AS repeated_keys, CAST(COUNT(*) FILTER (WHERE v > 1) AS BIGINT) AS conflicting_keys
FROM (SELECT n_nationkey, SUM(n) AS r, COUNT(*) AS v FROM (SELECT *, COUNT(*) AS n FROM raw_nation GROUP BY ALL) GROUP BY n_nationkey)
UNION ALL
SELECT 'raw_customer' AS table_name, CAST(SUM(r) AS BIGINT) AS rows, CAST(SUM(v) AS BIGINT) AS distinct_rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
  CAST(COUNT(*) FILTER (WHERE r > 1) AS BIGINT) AS repeated_keys, CAST(COUNT(*) FILTER (WHERE v > 1) AS BIGINT) AS conflicting_keys
FROM (SELECT c_custkey, SUM(n) AS r, COUNT(*) AS v FROM (SELECT *, COUNT(*) AS n FROM raw_customer GROUP BY ALL) GROUP BY c_custkey)
UNION ALL
SELECT 'raw_supplier' AS table_name, CAST(SUM(r) AS BIGINT) AS rows, CAST(SUM(v) AS BIGINT) AS distinct_rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
  CAST(COUNT(*) FILTER (WHERE r > 1) AS BIGINT) AS repeated_keys, CAST(COUNT(*) FILTER (WHERE v > 1) AS BIGINT) AS conflicting_keys
FROM (SELECT s_suppkey, SUM(n) AS r, COUNT(*) AS v FROM (SELECT *, COUNT(*) AS n FROM raw_supplier GROUP BY ALL) GROUP BY s_suppkey)
UNION ALL
SELECT 'raw_part' AS table_name, CAST(SUM(r) AS BIGINT) AS rows, CAST(SUM(v) AS BIGINT) AS distinct_rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
  CAST(COUNT(*) FILTER (WHERE r > 1) AS BIGINT) AS repeated_keys, CAST(COUNT(*) FILTER (WHERE v > 1) AS BIGINT) AS conflicting_keys
FROM (SELECT p_partkey, SUM(n) AS r, COUNT(*) AS v FROM (SELECT *, COUNT(*) AS n FROM raw_part GROUP BY ALL) GROUP BY p_partkey)
UNION ALL
SELECT 'raw_partsupp' AS table_name, CAST(SUM(r) AS BIGINT) AS rows, CAST(SUM(v) AS BIGINT) AS distinct_rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
  CAST(COUNT(*) FILTER (WHERE r > 1) AS BIGINT) AS repeated_keys, CAST(COUNT(*) FILTER (WHERE v > 1) AS BIGINT) AS conflicting_keys
FROM (SELECT ps_partkey, ps_suppkey, SUM(n) AS r, COUNT(*) AS v FROM (SELECT *, COUNT(*) AS n FROM raw_partsupp GROUP BY ALL) GROUP BY ps_partkey, ps_suppkey)
UNION ALL
SELECT 'raw_orders' AS table_name, CAST(SUM(r) AS BIGINT) AS rows, CAST(SUM(v) AS BIGINT) AS distinct_rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
  CAST(COUNT(*) FILTER (WHERE r > 1) AS BIGINT) AS repeated_keys, CAST(COUNT(*) FILTER (WHERE v > 1) AS BIGINT) AS conflicting_keys
FROM (SELECT o_orderkey, SUM(n) AS r, COUNT(*) AS v FROM (SELECT *, COUNT(*) AS n FROM raw_orders GROUP BY ALL) GROUP BY o_orderkey)
UNION ALL
SELECT 'raw_lineitem' AS table_name, CAST(SUM(r) AS BIGINT) AS rows, CAST(SUM(v) AS BIGINT) AS distinct_rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
  CAST(COUNT(*) FILTER (WHERE r > 1) AS BIGINT) AS repeated_keys, CAST(COUNT(*) FILTER (WHERE v > 1) AS BIGINT) AS conflicting_keys
FROM (SELECT l_orderkey, l_linenumber, SUM(n) AS r, COUNT(*) AS v FROM (SELECT *, COUNT(*) AS n FROM raw_lineitem GROUP BY ALL) GROUP BY l_orderkey, l_linenumber)
