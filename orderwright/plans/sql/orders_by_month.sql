-- Orders per yyyy-MM of creation.
SELECT strftime(created_at, '%Y-%m') AS orders_per_month, count(*) AS number
FROM clean_orders GROUP BY 1 ORDER BY 1 NULLS FIRST
