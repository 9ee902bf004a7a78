-- Every order with its customer's nation; left joins keep unmatched orders.
SELECT o.o_orderkey, o.o_custkey, o.o_orderstatus, o.o_totalprice, o.o_orderdate,
       o.o_orderpriority, c.c_nationkey, n.n_name
FROM raw_orders o
LEFT JOIN raw_customer c ON o.o_custkey = c.c_custkey
LEFT JOIN raw_nation n ON c.c_nationkey = n.n_nationkey
