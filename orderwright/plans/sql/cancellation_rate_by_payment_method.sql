-- Orders, canceled orders and their share per payment method.
SELECT Payment_method, count(*) AS orders,
       count(*) FILTER (WHERE status = 'canceled') AS canceled,
       (count(*) FILTER (WHERE status = 'canceled')) / count(*)::DOUBLE AS rate
FROM clean_orders GROUP BY Payment_method
