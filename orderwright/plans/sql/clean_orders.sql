-- The purchase order table from the order-line export, in DuckDB SQL.
WITH prepared AS (
  SELECT orderNumber, deliveryType, createTime, updateTime,
         coalesce(deliveredDate, '01 Jan 2000 00:00') AS deliveredDate,
         coalesce(customerName, '') AS customerName,
         coalesce(customerEmail, '') AS customerEmail,
         shippingName, shippingAddress, shippingAddress3, shippingAddress4, shippingAddress5,
         billingPhone,
         coalesce(payMethod, '') AS payMethod,
         coalesce(unitPrice, 155000) AS unitPrice,
         coalesce(sellerDiscountTotal, -28000) AS sellerDiscountTotal,
         coalesce(shippingFee, 3500) AS shippingFee,
         coalesce(status, '') AS status,
         coalesce(buyerFailedDeliveryReturnInitiator, '') AS buyerFailedDeliveryReturnInitiator,
         coalesce(buyerFailedDeliveryReason, '') AS buyerFailedDeliveryReason,
         coalesce(sellerNote, '') AS sellerNote
  FROM order_lines
  WHERE deliveryType IS NOT NULL AND createTime IS NOT NULL AND orderNumber IS NOT NULL
), rolled AS (
  SELECT orderNumber AS source_order_id,
         max(status) AS status,
         max(buyerFailedDeliveryReturnInitiator) AS Refund_status,
         max(deliveryType) AS Shipping_method,
         max(buyerFailedDeliveryReason) AS Cancellation_reason,
         max(deliveredDate) AS delivered_text,
         CAST(sum(unitPrice) AS BIGINT) AS total_unit_price,
         max(payMethod) AS Payment_method,
         CAST(sum(sellerDiscountTotal) AS BIGINT) AS Total_discount,
         CAST(sum(shippingFee) AS BIGINT) AS shipping_fee,
         max(shippingAddress) AS Street,
         max(shippingAddress3) AS city,
         max(shippingAddress4) AS District,
         max(shippingAddress5) AS Ward,
         max(customerName) AS source_customer_id,
         max(customerEmail) AS email,
         max(billingPhone) AS customer_unified_key,
         max(shippingName) AS customer_name,
         max(createTime) AS created_text,
         max(updateTime) AS updated_text,
         max(sellerNote) AS note
  FROM prepared
  GROUP BY orderNumber
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(delivered_text, '[0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}')
              THEN try_strptime(delivered_text, '%d %b %Y %H:%M') END AS delivered_date,
         CASE WHEN regexp_full_match(created_text, '[0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}')
              THEN try_strptime(created_text, '%d %b %Y %H:%M') END AS created_at,
         CASE WHEN regexp_full_match(updated_text, '[0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}')
              THEN try_strptime(updated_text, '%d %b %Y %H:%M') END AS updated_at,
         md5(CAST(source_order_id AS VARCHAR)) AS h
  FROM rolled
)
SELECT
  substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-'
    || substr('89ab', ((position(substr(h, 17, 1) IN '0123456789abcdef') - 1) % 4) + 1, 1)
    || substr(h, 18, 3) || '-' || substr(h, 21, 12) AS purchase_order_id,
  source_order_id,
  CAST(NULL AS VARCHAR) AS state,
  status,
  Refund_status,
  CAST(NULL AS VARCHAR) AS shipping_description,
  CAST(NULL AS VARCHAR) AS shipping_code,
  CAST(NULL AS VARCHAR) AS shipping_provider,
  Shipping_method,
  Cancellation_reason,
  CAST(NULL AS VARCHAR) AS Feedback,
  delivered_date,
  total_unit_price,
  Payment_method,
  shipping_fee,
  total_unit_price + shipping_fee AS Total_payment,
  Total_discount,
  Street, city, District, Ward,
  source_customer_id,
  email,
  lpad(CAST(customer_unified_key AS VARCHAR), 10, '0') AS phone,
  customer_name,
  CAST(NULL AS VARCHAR) AS remote_ip,
  CAST(NULL AS VARCHAR) AS customer_note,
  created_at,
  updated_at,
  note,
  CAST(NULL AS INTEGER) AS year,
  CAST(NULL AS INTEGER) AS month,
  CAST(NULL AS INTEGER) AS day,
  CAST(NULL AS VARCHAR) AS source_name,
  customer_unified_key,
  CAST(created_at AS DATE) AS date_key
FROM parsed
