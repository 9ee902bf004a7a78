-- Customer keys that placed no order.
SELECT c_custkey, CAST(COUNT(*) AS BIGINT) AS customer_rows, MIN(c_nationkey) AS c_nationkey
FROM raw_customer c
WHERE c_custkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.o_custkey = c.c_custkey)
GROUP BY c_custkey
