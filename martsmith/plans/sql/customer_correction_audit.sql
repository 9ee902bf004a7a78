-- Customers delivered in two or more differing versions.
WITH v AS (SELECT DISTINCT * FROM raw_customer)
SELECT c_custkey, CAST(COUNT(*) AS BIGINT) AS versions, MIN(c_acctbal) AS min_acctbal, MAX(c_acctbal) AS max_acctbal,
  COALESCE(list_sort(list_distinct(list(c_mktsegment) FILTER (WHERE c_mktsegment IS NOT NULL))), []::VARCHAR[]) AS segments
FROM v GROUP BY c_custkey HAVING COUNT(*) >= 2
