-- Customers with nation and region names; unknown geography drops.
SELECT c.c_custkey, c.c_mktsegment, c.c_acctbal, n.n_name, r.r_name
FROM raw_customer c
JOIN raw_nation n ON c.c_nationkey = n.n_nationkey
JOIN raw_region r ON n.n_regionkey = r.r_regionkey
