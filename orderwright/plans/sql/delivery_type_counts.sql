-- Raw lines per delivery type.
SELECT deliveryType, count(*) AS num FROM order_lines GROUP BY deliveryType
