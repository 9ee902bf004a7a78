-- Per-order lines mart: counts, exact money sums, lower-median discount.
WITH l AS (
  SELECT *,
    CASE WHEN regexp_matches(l_shipdate, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
         THEN CAST(try_strptime(substr(l_shipdate, 1, 10), '%Y-%m-%d') AS DATE) END AS ship_day,
    CASE WHEN regexp_matches(l_receiptdate, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
         THEN CAST(try_strptime(substr(l_receiptdate, 1, 10), '%Y-%m-%d') AS DATE) END AS receipt_day
  FROM raw_lineitem
)
SELECT
  l_orderkey,
  CAST(COUNT(*) AS BIGINT) AS count,
  CAST(SUM(CAST(l_extendedprice AS DECIMAL(20,2))) AS DOUBLE) AS sum_extendprice,
  quantile_disc(l_discount, 0.5) AS mean_discount,
  ROUND(CAST(SUM(CAST(l_tax AS DECIMAL(20,2))) AS DOUBLE) / COUNT(l_tax), 10) AS mean_tax,
  AVG(date_diff('day', ship_day, receipt_day)) AS delivery_days,
  CAST(COUNT(*) FILTER (WHERE l_returnflag = 'A') AS BIGINT) AS a_return_flags,
  CAST(COUNT(*) FILTER (WHERE l_returnflag = 'R') AS BIGINT) AS r_return_flags,
  CAST(COUNT(*) FILTER (WHERE l_returnflag = 'N') AS BIGINT) AS n_return_flags
FROM l
GROUP BY l_orderkey
