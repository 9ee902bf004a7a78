-- Cleaned customer rows: trimmed text, normalized codes, keyless rows and exact repeats removed.
SELECT DISTINCT
  c_custkey,
  NULLIF(regexp_replace(c_name, '^\s+|\s+$', '', 'g'), '') AS c_name,
  NULLIF(regexp_replace(c_address, '^\s+|\s+$', '', 'g'), '') AS c_address,
  c_nationkey,
  NULLIF(regexp_replace(c_phone, '^\s+|\s+$', '', 'g'), '') AS c_phone,
  c_acctbal,
  CASE WHEN upper(NULLIF(regexp_replace(c_mktsegment, '^\s+|\s+$', '', 'g'), '')) IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'HOUSEHOLD', 'MACHINERY') THEN upper(NULLIF(regexp_replace(c_mktsegment, '^\s+|\s+$', '', 'g'), '')) END AS c_mktsegment,
  NULLIF(regexp_replace(c_comment, '^\s+|\s+$', '', 'g'), '') AS c_comment
FROM raw_customer
WHERE c_custkey IS NOT NULL
