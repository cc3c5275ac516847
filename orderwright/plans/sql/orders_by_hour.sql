-- Orders per hour of creation.
SELECT CAST(hour(created_at) AS INTEGER) AS Hour_order, count(*) AS number_order
FROM clean_orders GROUP BY 1 ORDER BY 1 NULLS FIRST
