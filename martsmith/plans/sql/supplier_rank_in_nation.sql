-- Dense rank of suppliers by balance within their nation.
WITH cs AS (
SELECT DISTINCT
  s_suppkey,
  NULLIF(regexp_replace(s_name, '^\s+|\s+$', '', 'g'), '') AS s_name,
  NULLIF(regexp_replace(s_address, '^\s+|\s+$', '', 'g'), '') AS s_address,
  s_nationkey,
  NULLIF(regexp_replace(s_phone, '^\s+|\s+$', '', 'g'), '') AS s_phone,
  s_acctbal,
  NULLIF(regexp_replace(s_comment, '^\s+|\s+$', '', 'g'), '') AS s_comment
FROM raw_supplier
WHERE s_suppkey IS NOT NULL
)

SELECT n.n_name, s_suppkey, s_acctbal,
  CAST(DENSE_RANK() OVER (PARTITION BY n.n_name ORDER BY s_acctbal DESC) AS INTEGER) AS balance_rank,
  CAST(COUNT(*) OVER (PARTITION BY n.n_name) AS BIGINT) AS suppliers_in_nation
FROM cs JOIN raw_nation n ON cs.s_nationkey = n.n_nationkey WHERE s_acctbal IS NOT NULL
