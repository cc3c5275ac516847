-- Prepared lines per payment method.
SELECT payMethod, count(*) AS count FROM prepared_lines GROUP BY payMethod
