-- Status moves between consecutive exports of each order.
WITH s AS (
  SELECT orderNumber, exportedAt, max(status) AS st
  FROM order_updates WHERE orderNumber IS NOT NULL GROUP BY orderNumber, exportedAt
), p AS (
  SELECT lag(st) OVER (PARTITION BY orderNumber ORDER BY exportedAt) AS from_status,
         st AS to_status,
         row_number() OVER (PARTITION BY orderNumber ORDER BY exportedAt) AS rn
  FROM s
)
SELECT from_status, to_status, count(*) AS transitions
FROM p WHERE rn > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
