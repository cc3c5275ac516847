-- The three versions of the order table, newest first.
SELECT CAST(version AS BIGINT) AS version, CAST(ts AS TIMESTAMP) AS timestamp, operation,
       CAST(num_rows AS BIGINT) AS num_rows
FROM (VALUES (2, '2023-09-15 08:00', 'DELETE', (SELECT count(*) FROM (SELECT * FROM (SELECT * REPLACE (CASE WHEN status = 'delivered' THEN 'Giao hàng thành công' ELSE note END AS note) FROM clean_orders) AS v1 WHERE NOT coalesce(date_key < DATE '2022-01-01' OR status <> 'delivered', false)) AS v2)),
             (1, '2023-09-14 08:00', 'UPDATE', (SELECT count(*) FROM clean_orders)),
             (0, '2023-09-13 12:00', 'WRITE', (SELECT count(*) FROM clean_orders))) AS h(version, ts, operation, num_rows)
ORDER BY version DESC
