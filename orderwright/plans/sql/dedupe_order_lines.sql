-- Distinct rows of the order-line export.
SELECT DISTINCT * FROM order_lines
