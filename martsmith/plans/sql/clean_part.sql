-- Cleaned part rows: trimmed text, normalized codes, keyless rows and exact repeats removed.
SELECT DISTINCT
  p_partkey,
  NULLIF(regexp_replace(p_name, '^\s+|\s+$', '', 'g'), '') AS p_name,
  NULLIF(regexp_replace(p_mfgr, '^\s+|\s+$', '', 'g'), '') AS p_mfgr,
  NULLIF(regexp_replace(p_brand, '^\s+|\s+$', '', 'g'), '') AS p_brand,
  upper(regexp_replace(NULLIF(regexp_replace(p_type, '^\s+|\s+$', '', 'g'), ''), '\s+', ' ', 'g')) AS p_type,
  p_size,
  upper(regexp_replace(NULLIF(regexp_replace(p_container, '^\s+|\s+$', '', 'g'), ''), '\s+', ' ', 'g')) AS p_container,
  p_retailprice,
  NULLIF(regexp_replace(p_comment, '^\s+|\s+$', '', 'g'), '') AS p_comment
FROM raw_part
WHERE p_partkey IS NOT NULL
