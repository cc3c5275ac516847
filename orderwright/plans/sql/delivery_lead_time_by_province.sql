-- Hours from creation to delivery per province, delivered orders only.
SELECT city, count(*) AS orders,
       avg(epoch_us(delivered_date) - epoch_us(created_at)) / 3600000000.0 AS avg_hours,
       max(epoch_us(delivered_date) - epoch_us(created_at)) / 3600000000.0 AS max_hours
FROM clean_orders
WHERE status = 'delivered' AND created_at IS NOT NULL AND delivered_date >= TIMESTAMP '2001-01-01'
GROUP BY city
