-- When each order was placed and first reached each status.
WITH listed AS (
  SELECT orderNumber, createTime, updateTime, lower(status) AS status FROM order_lines
  UNION ALL
  SELECT orderNumber, createTime, updateTime, lower(status) FROM order_updates
), parsed AS (
  SELECT orderNumber, status,
         CASE WHEN regexp_full_match(createTime, '[0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}')
              THEN try_strptime(createTime, '%d %b %Y %H:%M') END AS created,
         CASE WHEN regexp_full_match(updateTime, '[0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}')
              THEN try_strptime(updateTime, '%d %b %Y %H:%M') END AS changed
  FROM listed WHERE orderNumber IS NOT NULL
)
SELECT orderNumber, min(created) AS ordered_at,
       min(changed) FILTER (WHERE status = 'pending') AS pending_at,
       min(changed) FILTER (WHERE status = 'ready_to_ship') AS ready_to_ship_at,
       min(changed) FILTER (WHERE status = 'shipped') AS shipped_at,
       min(changed) FILTER (WHERE status = 'delivered') AS delivered_at,
       min(changed) FILTER (WHERE status = 'failed_delivery') AS failed_delivery_at,
       min(changed) FILTER (WHERE status = 'returned') AS returned_at,
       min(changed) FILTER (WHERE status = 'canceled') AS canceled_at
FROM parsed GROUP BY orderNumber
