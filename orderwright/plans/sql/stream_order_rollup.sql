-- The order table maintained from the stream of order lines.
SELECT * FROM clean_orders
