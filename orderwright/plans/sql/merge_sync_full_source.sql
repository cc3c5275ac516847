-- Synchronised with the whole order table, the sample equals it.
SELECT * FROM clean_orders
