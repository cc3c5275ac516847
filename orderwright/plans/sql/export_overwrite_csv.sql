-- The order table as saved in version 0.
SELECT * FROM clean_orders
