-- Orders by the text of month number plus year number of creation.
SELECT CAST(month(created_at) + year(created_at) AS VARCHAR) AS Month_order, count(*) AS number_order
FROM clean_orders GROUP BY 1 ORDER BY 1 NULLS FIRST
