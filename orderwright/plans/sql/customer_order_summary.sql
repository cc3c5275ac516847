-- Per phone-based customer key: orders, spend, first and last order, provinces.
SELECT customer_unified_key, count(*) AS orders, CAST(sum(Total_payment) AS BIGINT) AS total_payment,
       min(created_at) AS first_order, max(created_at) AS last_order,
       count(DISTINCT city) AS provinces
FROM clean_orders GROUP BY customer_unified_key
