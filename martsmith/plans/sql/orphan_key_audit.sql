-- Per foreign-key relation: child rows, NULL keys, orphan rows and orphan keys.
SELECT 'raw_nation.n_regionkey -> raw_region.r_regionkey' AS relation, CAST(COUNT(*) AS BIGINT) AS child_rows, CAST(COUNT(*) FILTER (WHERE n_regionkey IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) FILTER (WHERE n_regionkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_region WHERE raw_region.r_regionkey = raw_nation.n_regionkey)) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT n_regionkey) FILTER (WHERE n_regionkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_region WHERE raw_region.r_regionkey = raw_nation.n_regionkey)) AS BIGINT) AS orphan_keys FROM raw_nation
UNION ALL
SELECT 'raw_customer.c_nationkey -> raw_nation.n_nationkey' AS relation, CAST(COUNT(*) AS BIGINT) AS child_rows, CAST(COUNT(*) FILTER (WHERE c_nationkey IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) FILTER (WHERE c_nationkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_nation WHERE raw_nation.n_nationkey = raw_customer.c_nationkey)) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT c_nationkey) FILTER (WHERE c_nationkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_nation WHERE raw_nation.n_nationkey = raw_customer.c_nationkey)) AS BIGINT) AS orphan_keys FROM raw_customer
UNION ALL
SELECT 'raw_supplier.s_nationkey -> raw_nation.n_nationkey' AS relation, CAST(COUNT(*) AS BIGINT) AS child_rows, CAST(COUNT(*) FILTER (WHERE s_nationkey IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) FILTER (WHERE s_nationkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_nation WHERE raw_nation.n_nationkey = raw_supplier.s_nationkey)) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT s_nationkey) FILTER (WHERE s_nationkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_nation WHERE raw_nation.n_nationkey = raw_supplier.s_nationkey)) AS BIGINT) AS orphan_keys FROM raw_supplier
UNION ALL
SELECT 'raw_orders.o_custkey -> raw_customer.c_custkey' AS relation, CAST(COUNT(*) AS BIGINT) AS child_rows, CAST(COUNT(*) FILTER (WHERE o_custkey IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) FILTER (WHERE o_custkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customer WHERE raw_customer.c_custkey = raw_orders.o_custkey)) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT o_custkey) FILTER (WHERE o_custkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customer WHERE raw_customer.c_custkey = raw_orders.o_custkey)) AS BIGINT) AS orphan_keys FROM raw_orders
UNION ALL
SELECT 'raw_partsupp.ps_partkey -> raw_part.p_partkey' AS relation, CAST(COUNT(*) AS BIGINT) AS child_rows, CAST(COUNT(*) FILTER (WHERE ps_partkey IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) FILTER (WHERE ps_partkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_part WHERE raw_part.p_partkey = raw_partsupp.ps_partkey)) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT ps_partkey) FILTER (WHERE ps_partkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_part WHERE raw_part.p_partkey = raw_partsupp.ps_partkey)) AS BIGINT) AS orphan_keys FROM raw_partsupp
UNION ALL
SELECT 'raw_lineitem.l_partkey -> raw_part.p_partkey' AS relation, CAST(COUNT(*) AS BIGINT) AS child_rows, CAST(COUNT(*) FILTER (WHERE l_partkey IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) FILTER (WHERE l_partkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_part WHERE raw_part.p_partkey = raw_lineitem.l_partkey)) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT l_partkey) FILTER (WHERE l_partkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_part WHERE raw_part.p_partkey = raw_lineitem.l_partkey)) AS BIGINT) AS orphan_keys FROM raw_lineitem
UNION ALL
SELECT 'raw_partsupp.ps_suppkey -> raw_supplier.s_suppkey' AS relation, CAST(COUNT(*) AS BIGINT) AS child_rows, CAST(COUNT(*) FILTER (WHERE ps_suppkey IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) FILTER (WHERE ps_suppkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_supplier WHERE raw_supplier.s_suppkey = raw_partsupp.ps_suppkey)) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT ps_suppkey) FILTER (WHERE ps_suppkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_supplier WHERE raw_supplier.s_suppkey = raw_partsupp.ps_suppkey)) AS BIGINT) AS orphan_keys FROM raw_partsupp
UNION ALL
SELECT 'raw_lineitem.l_suppkey -> raw_supplier.s_suppkey' AS relation, CAST(COUNT(*) AS BIGINT) AS child_rows, CAST(COUNT(*) FILTER (WHERE l_suppkey IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) FILTER (WHERE l_suppkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_supplier WHERE raw_supplier.s_suppkey = raw_lineitem.l_suppkey)) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT l_suppkey) FILTER (WHERE l_suppkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_supplier WHERE raw_supplier.s_suppkey = raw_lineitem.l_suppkey)) AS BIGINT) AS orphan_keys FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem.l_orderkey -> raw_orders.o_orderkey' AS relation, CAST(COUNT(*) AS BIGINT) AS child_rows, CAST(COUNT(*) FILTER (WHERE l_orderkey IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) FILTER (WHERE l_orderkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders WHERE raw_orders.o_orderkey = raw_lineitem.l_orderkey)) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT l_orderkey) FILTER (WHERE l_orderkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders WHERE raw_orders.o_orderkey = raw_lineitem.l_orderkey)) AS BIGINT) AS orphan_keys FROM raw_lineitem
