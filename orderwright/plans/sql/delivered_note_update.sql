-- Version 1: delivered orders carry the delivery-success note.
SELECT * REPLACE (CASE WHEN status = 'delivered' THEN 'Giao hàng thành công' ELSE note END AS note) FROM clean_orders
