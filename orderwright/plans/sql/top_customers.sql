-- The 20 recipient names with the most orders, ties by name with null first.
SELECT customer_name, count(*) AS number FROM clean_orders GROUP BY customer_name
ORDER BY number DESC, customer_name ASC NULLS FIRST LIMIT 20
