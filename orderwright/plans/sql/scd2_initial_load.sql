-- Every order current from 2022-01-01 to the open end.
SELECT *, CAST(1 AS INTEGER) AS is_current, TIMESTAMP '2022-01-01 00:00:00' AS effective_ts,
       TIMESTAMP '9999-12-31 23:59:59.999' AS expiry_ts
FROM clean_orders
