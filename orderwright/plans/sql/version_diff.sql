-- Orders deleted, inserted or changed between versions 0 and 2.
WITH v0 AS (SELECT * FROM clean_orders), v2 AS (SELECT * FROM (SELECT * REPLACE (CASE WHEN status = 'delivered' THEN 'Giao hàng thành công' ELSE note END AS note) FROM clean_orders) AS v1 WHERE NOT coalesce(date_key < DATE '2022-01-01' OR status <> 'delivered', false))
SELECT coalesce(v0.source_order_id, v2.source_order_id) AS source_order_id,
       CASE WHEN v2.source_order_id IS NULL THEN 'deleted'
            WHEN v0.source_order_id IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM v0 FULL JOIN v2 ON v0.source_order_id = v2.source_order_id
WHERE v0.source_order_id IS NULL OR v2.source_order_id IS NULL OR v0.purchase_order_id IS DISTINCT FROM v2.purchase_order_id OR v0.state IS DISTINCT FROM v2.state OR v0.status IS DISTINCT FROM v2.status OR v0.Refund_status IS DISTINCT FROM v2.Refund_status OR v0.shipping_description IS DISTINCT FROM v2.shipping_description OR v0.shipping_code IS DISTINCT FROM v2.shipping_code OR v0.shipping_provider IS DISTINCT FROM v2.shipping_provider OR v0.Shipping_method IS DISTINCT FROM v2.Shipping_method OR v0.Cancellation_reason IS DISTINCT FROM v2.Cancellation_reason OR v0.Feedback IS DISTINCT FROM v2.Feedback OR v0.delivered_date IS DISTINCT FROM v2.delivered_date OR v0.total_unit_price IS DISTINCT FROM v2.total_unit_price OR v0.Payment_method IS DISTINCT FROM v2.Payment_method OR v0.shipping_fee IS DISTINCT FROM v2.shipping_fee OR v0.Total_payment IS DISTINCT FROM v2.Total_payment OR v0.Total_discount IS DISTINCT FROM v2.Total_discount OR v0.Street IS DISTINCT FROM v2.Street OR v0.city IS DISTINCT FROM v2.city OR v0.District IS DISTINCT FROM v2.District OR v0.Ward IS DISTINCT FROM v2.Ward OR v0.source_customer_id IS DISTINCT FROM v2.source_customer_id OR v0.email IS DISTINCT FROM v2.email OR v0.phone IS DISTINCT FROM v2.phone OR v0.customer_name IS DISTINCT FROM v2.customer_name OR v0.remote_ip IS DISTINCT FROM v2.remote_ip OR v0.customer_note IS DISTINCT FROM v2.customer_note OR v0.created_at IS DISTINCT FROM v2.created_at OR v0.updated_at IS DISTINCT FROM v2.updated_at OR v0.note IS DISTINCT FROM v2.note OR v0.year IS DISTINCT FROM v2.year OR v0.month IS DISTINCT FROM v2.month OR v0.day IS DISTINCT FROM v2.day OR v0.source_name IS DISTINCT FROM v2.source_name OR v0.customer_unified_key IS DISTINCT FROM v2.customer_unified_key OR v0.date_key IS DISTINCT FROM v2.date_key
