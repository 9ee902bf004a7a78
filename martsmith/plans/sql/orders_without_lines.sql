-- Order keys with no line, with raw row count and earliest date.
SELECT o_orderkey, CAST(COUNT(*) AS BIGINT) AS order_rows, MIN(o_orderdate) AS o_orderdate
FROM raw_orders o
WHERE o_orderkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_lineitem l WHERE l.l_orderkey = o.o_orderkey)
GROUP BY o_orderkey
