-- Part keys that no supply offer covers.
SELECT p_partkey, CAST(COUNT(*) AS BIGINT) AS part_rows
FROM raw_part p
WHERE p_partkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_partsupp ps WHERE ps.ps_partkey = p.p_partkey)
GROUP BY p_partkey
