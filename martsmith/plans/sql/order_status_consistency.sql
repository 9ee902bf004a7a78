-- Stated order status against the status implied by line statuses.
WITH derived AS (
  SELECT l_orderkey,
    CASE WHEN bool_or(l_linestatus = 'F') AND bool_or(l_linestatus = 'O') THEN 'P'
         WHEN bool_or(l_linestatus = 'F') THEN 'F' ELSE 'O' END AS derived_status
  FROM raw_lineitem WHERE l_linestatus IN ('F', 'O') GROUP BY l_orderkey
), stated AS (
  SELECT DISTINCT o_orderkey, o_orderstatus FROM raw_orders WHERE o_orderkey IS NOT NULL
)
SELECT s.o_orderkey, s.o_orderstatus, d.derived_status,
  COALESCE(s.o_orderstatus = d.derived_status, false) AS consistent
FROM stated s LEFT JOIN derived d ON s.o_orderkey = d.l_orderkey
