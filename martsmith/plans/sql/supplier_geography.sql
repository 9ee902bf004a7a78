-- Suppliers with nation and region names; unknown geography drops.
SELECT s.s_suppkey, s.s_acctbal, n.n_name, r.r_name
FROM raw_supplier s
JOIN raw_nation n ON s.s_nationkey = n.n_nationkey
JOIN raw_region r ON n.n_regionkey = r.r_regionkey
