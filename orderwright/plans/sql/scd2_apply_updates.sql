-- Type 2 dimension after every export, in export order.
WITH batches AS (
WITH prepared AS (
  SELECT orderNumber, exportedAt, deliveryType, createTime, updateTime,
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
  FROM (SELECT * FROM order_updates WHERE deliveryType IS NOT NULL AND createTime IS NOT NULL AND orderNumber IS NOT NULL) AS src
  WHERE deliveryType IS NOT NULL AND createTime IS NOT NULL AND orderNumber IS NOT NULL
), rolled AS (
  SELECT orderNumber AS source_order_id, CAST(exportedAt AS TIMESTAMP) AS export_time,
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
  GROUP BY orderNumber, exportedAt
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
  CAST(created_at AS DATE) AS date_key,
  export_time AS exportedAt
FROM parsed
), seq AS (
  SELECT purchase_order_id, source_order_id, state, status, Refund_status, shipping_description, shipping_code, shipping_provider, Shipping_method, Cancellation_reason, Feedback, delivered_date, total_unit_price, Payment_method, shipping_fee, Total_payment, Total_discount, Street, city, District, Ward, source_customer_id, email, phone, customer_name, remote_ip, customer_note, created_at, updated_at, note, year, month, day, source_name, customer_unified_key, date_key, TIMESTAMP '2022-01-01 00:00:00' AS t FROM clean_orders
  UNION ALL
  SELECT purchase_order_id, source_order_id, state, status, Refund_status, shipping_description, shipping_code, shipping_provider, Shipping_method, Cancellation_reason, Feedback, delivered_date, total_unit_price, Payment_method, shipping_fee, Total_payment, Total_discount, Street, city, District, Ward, source_customer_id, email, phone, customer_name, remote_ip, customer_note, created_at, updated_at, note, year, month, day, source_name, customer_unified_key, date_key, exportedAt AS t FROM batches
), flagged AS (
  SELECT *, row_number() OVER k AS rn, (state IS NOT DISTINCT FROM lag(state) OVER k AND status IS NOT DISTINCT FROM lag(status) OVER k AND Refund_status IS NOT DISTINCT FROM lag(Refund_status) OVER k AND shipping_description IS NOT DISTINCT FROM lag(shipping_description) OVER k AND shipping_code IS NOT DISTINCT FROM lag(shipping_code) OVER k AND shipping_provider IS NOT DISTINCT FROM lag(shipping_provider) OVER k AND Shipping_method IS NOT DISTINCT FROM lag(Shipping_method) OVER k AND Cancellation_reason IS NOT DISTINCT FROM lag(Cancellation_reason) OVER k AND Feedback IS NOT DISTINCT FROM lag(Feedback) OVER k AND delivered_date IS NOT DISTINCT FROM lag(delivered_date) OVER k AND total_unit_price IS NOT DISTINCT FROM lag(total_unit_price) OVER k AND Payment_method IS NOT DISTINCT FROM lag(Payment_method) OVER k AND shipping_fee IS NOT DISTINCT FROM lag(shipping_fee) OVER k AND Total_payment IS NOT DISTINCT FROM lag(Total_payment) OVER k AND Total_discount IS NOT DISTINCT FROM lag(Total_discount) OVER k AND Street IS NOT DISTINCT FROM lag(Street) OVER k AND city IS NOT DISTINCT FROM lag(city) OVER k AND District IS NOT DISTINCT FROM lag(District) OVER k AND Ward IS NOT DISTINCT FROM lag(Ward) OVER k AND source_customer_id IS NOT DISTINCT FROM lag(source_customer_id) OVER k AND email IS NOT DISTINCT FROM lag(email) OVER k AND phone IS NOT DISTINCT FROM lag(phone) OVER k AND customer_name IS NOT DISTINCT FROM lag(customer_name) OVER k AND remote_ip IS NOT DISTINCT FROM lag(remote_ip) OVER k AND customer_note IS NOT DISTINCT FROM lag(customer_note) OVER k AND created_at IS NOT DISTINCT FROM lag(created_at) OVER k AND updated_at IS NOT DISTINCT FROM lag(updated_at) OVER k AND note IS NOT DISTINCT FROM lag(note) OVER k AND year IS NOT DISTINCT FROM lag(year) OVER k AND month IS NOT DISTINCT FROM lag(month) OVER k AND day IS NOT DISTINCT FROM lag(day) OVER k AND source_name IS NOT DISTINCT FROM lag(source_name) OVER k AND customer_unified_key IS NOT DISTINCT FROM lag(customer_unified_key) OVER k AND date_key IS NOT DISTINCT FROM lag(date_key) OVER k) AS same_as_prev
  FROM seq
  WINDOW k AS (PARTITION BY source_order_id ORDER BY t)
), kept AS (
  SELECT * FROM flagged WHERE rn = 1 OR NOT same_as_prev
)
SELECT purchase_order_id, source_order_id, state, status, Refund_status, shipping_description, shipping_code, shipping_provider, Shipping_method, Cancellation_reason, Feedback, delivered_date, total_unit_price, Payment_method, shipping_fee, Total_payment, Total_discount, Street, city, District, Ward, source_customer_id, email, phone, customer_name, remote_ip, customer_note, created_at, updated_at, note, year, month, day, source_name, customer_unified_key, date_key,
       CAST(CASE WHEN lead(t) OVER k IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_current,
       t AS effective_ts,
       coalesce(lead(t) OVER k, TIMESTAMP '9999-12-31 23:59:59.999') AS expiry_ts
FROM kept
WINDOW k AS (PARTITION BY source_order_id ORDER BY t)
