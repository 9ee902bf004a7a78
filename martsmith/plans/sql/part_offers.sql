-- Denormalized supply offers: part, offer, supplier nation.
SELECT p.p_partkey, p.p_type, p.p_container, p.p_size, p.p_retailprice,
       ps.ps_suppkey, ps.ps_supplycost, s.s_nationkey, n.n_name
FROM raw_part p
JOIN raw_partsupp ps ON p.p_partkey = ps.ps_partkey
JOIN raw_supplier s ON ps.ps_suppkey = s.s_suppkey
JOIN raw_nation n ON s.s_nationkey = n.n_nationkey
