-- Matched orders marked 'No refund'; a placeholder row per new order.
SELECT c.* REPLACE (CASE WHEN EXISTS (SELECT 1 FROM latest_order_updates l
                                      WHERE l.source_order_id = c.source_order_id)
                         THEN 'No refund' ELSE c.Refund_status END AS Refund_status)
FROM clean_orders c
UNION ALL
SELECT CAST(NULL AS VARCHAR) AS purchase_order_id,
       CAST(NULL AS BIGINT) AS source_order_id,
       CAST(NULL AS VARCHAR) AS state,
       CAST(NULL AS VARCHAR) AS status,
       'Loading...' AS Refund_status,
       CAST(NULL AS VARCHAR) AS shipping_description,
       CAST(NULL AS VARCHAR) AS shipping_code,
       CAST(NULL AS VARCHAR) AS shipping_provider,
       CAST(NULL AS VARCHAR) AS Shipping_method,
       CAST(NULL AS VARCHAR) AS Cancellation_reason,
       CAST(NULL AS VARCHAR) AS Feedback,
       CAST(NULL AS TIMESTAMP) AS delivered_date,
       CAST(NULL AS BIGINT) AS total_unit_price,
       CAST(NULL AS VARCHAR) AS Payment_method,
       CAST(NULL AS BIGINT) AS shipping_fee,
       CAST(NULL AS BIGINT) AS Total_payment,
       CAST(NULL AS BIGINT) AS Total_discount,
       CAST(NULL AS VARCHAR) AS Street,
       CAST(NULL AS VARCHAR) AS city,
       CAST(NULL AS VARCHAR) AS District,
       CAST(NULL AS VARCHAR) AS Ward,
       CAST(NULL AS VARCHAR) AS source_customer_id,
       CAST(NULL AS VARCHAR) AS email,
       CAST(NULL AS VARCHAR) AS phone,
       CAST(NULL AS VARCHAR) AS customer_name,
       CAST(NULL AS VARCHAR) AS remote_ip,
       CAST(NULL AS VARCHAR) AS customer_note,
       CAST(NULL AS TIMESTAMP) AS created_at,
       CAST(NULL AS TIMESTAMP) AS updated_at,
       CAST(NULL AS VARCHAR) AS note,
       CAST(NULL AS INTEGER) AS year,
       CAST(NULL AS INTEGER) AS month,
       CAST(NULL AS INTEGER) AS day,
       CAST(NULL AS VARCHAR) AS source_name,
       CAST(NULL AS BIGINT) AS customer_unified_key,
       CAST(NULL AS DATE) AS date_key
FROM latest_order_updates l
WHERE NOT EXISTS (SELECT 1 FROM clean_orders c WHERE c.source_order_id = l.source_order_id)
