-- Synchronised with the latest updates, the table equals them.
SELECT * FROM latest_order_updates
