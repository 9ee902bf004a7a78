-- Recency, frequency and monetary scores 1 to 5 of ordering customers.
WITH co AS (
SELECT DISTINCT
  o_orderkey,
  o_custkey,
  CASE WHEN upper(NULLIF(regexp_replace(o_orderstatus, '^\s+|\s+$', '', 'g'), '')) IN ('F', 'O', 'P') THEN upper(NULLIF(regexp_replace(o_orderstatus, '^\s+|\s+$', '', 'g'), '')) END AS o_orderstatus,
  o_totalprice,
  CAST(o_orderdate AS DATE) AS o_orderdate,
  CASE WHEN upper(NULLIF(regexp_replace(o_orderpriority, '^\s+|\s+$', '', 'g'), '')) IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW') THEN upper(NULLIF(regexp_replace(o_orderpriority, '^\s+|\s+$', '', 'g'), '')) END AS o_orderpriority,
  NULLIF(regexp_replace(o_clerk, '^\s+|\s+$', '', 'g'), '') AS o_clerk,
  o_shippriority,
  NULLIF(regexp_replace(o_comment, '^\s+|\s+$', '', 'g'), '') AS o_comment
FROM raw_orders
WHERE o_orderkey IS NOT NULL
),
ro AS (
  SELECT o_orderkey, CASE WHEN MIN(o_custkey) = MAX(o_custkey) THEN MIN(o_custkey) END AS o_custkey, CASE WHEN MIN(o_orderdate) = MAX(o_orderdate) THEN MIN(o_orderdate) END AS o_orderdate, CASE WHEN MIN(o_totalprice) = MAX(o_totalprice) THEN MIN(o_totalprice) END AS o_totalprice, CASE WHEN MIN(o_orderpriority) = MAX(o_orderpriority) THEN MIN(o_orderpriority) END AS o_orderpriority, CASE WHEN MIN(o_orderstatus) = MAX(o_orderstatus) THEN MIN(o_orderstatus) END AS o_orderstatus
  FROM co GROUP BY o_orderkey
),
hist AS (
  SELECT o_custkey, COUNT(*) AS orders, MIN(o_orderdate) AS first_order_date, MAX(o_orderdate) AS last_order_date,
    CAST(SUM(CAST(o_totalprice AS DECIMAL(20,2))) AS DOUBLE) AS total_value, ROUND(CAST(SUM(CAST(o_totalprice AS DECIMAL(20,2))) AS DOUBLE) / COUNT(o_totalprice), 10) AS avg_value
  FROM ro WHERE o_custkey IS NOT NULL GROUP BY o_custkey
)
,
b AS (
  SELECT o_custkey, CAST(date_diff('day', last_order_date, DATE '1998-08-02') AS INTEGER) AS recency_days,
    CAST(orders AS BIGINT) AS frequency, total_value AS monetary
  FROM hist WHERE last_order_date IS NOT NULL AND total_value IS NOT NULL
), s AS (
  SELECT *,
    CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / COUNT(*) OVER ()) AS INTEGER) AS r_score,
    CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / COUNT(*) OVER ()) AS INTEGER) AS f_score,
    CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / COUNT(*) OVER ()) AS INTEGER) AS m_score
  FROM b
)
SELECT o_custkey, recency_days, frequency, monetary, r_score, f_score, m_score,
  CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM s
