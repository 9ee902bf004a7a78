-- Histogram of orders by distinct line numbers, orders without lines included.
WITH k AS (SELECT DISTINCT o_orderkey FROM raw_orders WHERE o_orderkey IS NOT NULL),
s AS (SELECT l_orderkey, COUNT(DISTINCT l_linenumber) AS sz FROM raw_lineitem GROUP BY 1)
SELECT CAST(COALESCE(s.sz, 0) AS INTEGER) AS size, CAST(COUNT(*) AS BIGINT) AS orders
FROM k LEFT JOIN s ON k.o_orderkey = s.l_orderkey GROUP BY 1
