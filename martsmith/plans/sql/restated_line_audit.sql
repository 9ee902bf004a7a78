-- Order lines delivered in two or more differing versions.
WITH v AS (SELECT *, COUNT(*) AS n FROM raw_lineitem GROUP BY ALL)
SELECT l_orderkey, l_linenumber, CAST(COUNT(*) AS BIGINT) AS versions, CAST(SUM(n) AS BIGINT) AS raw_rows,
  MIN(l_quantity) AS min_quantity, MAX(l_quantity) AS max_quantity,
  MIN(l_extendedprice) AS min_extendedprice, MAX(l_extendedprice) AS max_extendedprice
FROM v GROUP BY l_orderkey, l_linenumber HAVING COUNT(*) >= 2
