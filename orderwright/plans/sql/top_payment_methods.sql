-- The ten payment methods used by the most orders, ties by method.
SELECT Payment_method, count(*) AS total FROM clean_orders GROUP BY Payment_method
ORDER BY total DESC, Payment_method ASC NULLS FIRST LIMIT 10
