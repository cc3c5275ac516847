-- Change rows that arrive after a newer state of their order was exported.
WITH r AS (
  SELECT orderItemId, orderNumber, CAST(exportedAt AS TIMESTAMP) AS exportedAt,
         CASE WHEN regexp_full_match(updateTime, '[0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(updateTime, '%d %b %Y %H:%M') END AS updated_at
  FROM order_updates WHERE orderNumber IS NOT NULL
), x AS (
  SELECT r.*, (SELECT max(e.updated_at) FROM r e
               WHERE e.orderNumber = r.orderNumber AND e.exportedAt < r.exportedAt) AS newest_seen
  FROM r
)
SELECT orderItemId, orderNumber, exportedAt, updated_at, newest_seen
FROM x WHERE updated_at IS NOT NULL AND newest_seen > updated_at
