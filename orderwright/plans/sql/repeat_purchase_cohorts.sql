-- Customers per first-order month cohort and months since.
WITH p AS (
  SELECT DISTINCT customer_unified_key AS k, date_trunc('month', created_at) AS m
  FROM clean_orders WHERE customer_unified_key IS NOT NULL AND created_at IS NOT NULL
), c AS (SELECT k, m, min(m) OVER (PARTITION BY k) AS c FROM p)
SELECT strftime(c, '%Y-%m') AS cohort, CAST(datediff('month', c, m) AS INTEGER) AS month_offset,
       count(*) AS customers
FROM c GROUP BY 1, 2
