-- History after an interrupted version 1 was saved again.
SELECT CAST(version AS BIGINT) AS version, CAST(ts AS TIMESTAMP) AS timestamp, operation,
       CAST(num_rows AS BIGINT) AS num_rows
FROM (VALUES (1, '2023-09-14 08:00', 'UPDATE', (SELECT count(*) FROM clean_orders)),
             (0, '2023-09-13 12:00', 'WRITE', (SELECT count(*) FROM clean_orders))) AS h(version, ts, operation, num_rows)
ORDER BY version DESC
