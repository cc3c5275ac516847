-- Latest updates overwrite their orders; other orders stay.
SELECT * FROM latest_order_updates
UNION ALL
SELECT * FROM clean_orders c
WHERE NOT EXISTS (SELECT 1 FROM latest_order_updates l WHERE l.source_order_id = c.source_order_id)
