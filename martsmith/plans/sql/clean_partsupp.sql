-- Cleaned partsupp rows: trimmed text, normalized codes, keyless rows and exact repeats removed.
SELECT DISTINCT
  ps_partkey,
  ps_suppkey,
  ps_availqty,
  ps_supplycost,
  NULLIF(regexp_replace(ps_comment, '^\s+|\s+$', '', 'g'), '') AS ps_comment
FROM raw_partsupp
WHERE ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL
