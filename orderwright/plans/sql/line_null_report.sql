-- Per export column: nulls, missing-value tokens and blank texts.
SELECT 'orderItemId' AS column_name, count(*) AS rows, count(*) - count(orderItemId) AS nulls, CAST(0 AS BIGINT) AS tokens, CAST(0 AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'orderNumber' AS column_name, count(*) AS rows, count(*) - count(orderNumber) AS nulls, CAST(0 AS BIGINT) AS tokens, CAST(0 AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'deliveryType' AS column_name, count(*) AS rows, count(*) - count(deliveryType) AS nulls, CAST(count(*) FILTER (WHERE deliveryType IN ('nan', 'NaN', 'NaT', 'null')) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE regexp_full_match(deliveryType, '[\t\n\x0B\f\r\p{Z}]*')) AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'createTime' AS column_name, count(*) AS rows, count(*) - count(createTime) AS nulls, CAST(count(*) FILTER (WHERE createTime IN ('nan', 'NaN', 'NaT', 'null')) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE regexp_full_match(createTime, '[\t\n\x0B\f\r\p{Z}]*')) AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'updateTime' AS column_name, count(*) AS rows, count(*) - count(updateTime) AS nulls, CAST(count(*) FILTER (WHERE updateTime IN ('nan', 'NaN', 'NaT', 'null')) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE regexp_full_match(updateTime, '[\t\n\x0B\f\r\p{Z}]*')) AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'deliveredDate' AS column_name, count(*) AS rows, count(*) - count(deliveredDate) AS nulls, CAST(count(*) FILTER (WHERE deliveredDate IN ('nan', 'NaN', 'NaT', 'null')) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE regexp_full_match(deliveredDate, '[\t\n\x0B\f\r\p{Z}]*')) AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'customerName' AS column_name, count(*) AS rows, count(*) - count(customerName) AS nulls, CAST(count(*) FILTER (WHERE customerName IN ('nan', 'NaN', 'NaT', 'null')) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE regexp_full_match(customerName, '[\t\n\x0B\f\r\p{Z}]*')) AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'customerEmail' AS column_name, count(*) AS rows, count(*) - count(customerEmail) AS nulls, CAST(count(*) FILTER (WHERE customerEmail IN ('nan', 'NaN', 'NaT', 'null')) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE regexp_full_match(customerEmail, '[\t\n\x0B\f\r\p{Z}]*')) AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'shippingName' AS column_name, count(*) AS rows, count(*) - count(shippingName) AS nulls, CAST(count(*) FILTER (WHERE shippingName IN ('nan', 'NaN', 'NaT', 'null')) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE regexp_full_match(shippingName, '[\t\n\x0B\f\r\p{Z}]*')) AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'shippingAddress' AS column_name, count(*) AS rows, count(*) - count(shippingAddress) AS nulls, CAST(count(*) FILTER (WHERE shippingAddress IN ('nan', 'NaN', 'NaT', 'null')) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE regexp_full_match(shippingAddress, '[\t\n\x0B\f\r\p{Z}]*')) AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'shippingAddress3' AS column_name, count(*) AS rows, count(*) - count(shippingAddress3) AS nulls, CAST(count(*) FILTER (WHERE shippingAddress3 IN ('nan', 'NaN', 'NaT', 'null')) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE regexp_full_match(shippingAddress3, '[\t\n\x0B\f\r\p{Z}]*')) AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'shippingAddress4' AS column_name, count(*) AS rows, count(*) - count(shippingAddress4) AS nulls, CAST(count(*) FILTER (WHERE shippingAddress4 IN ('nan', 'NaN', 'NaT', 'null')) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE regexp_full_match(shippingAddress4, '[\t\n\x0B\f\r\p{Z}]*')) AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'shippingAddress5' AS column_name, count(*) AS rows, count(*) - count(shippingAddress5) AS nulls, CAST(count(*) FILTER (WHERE shippingAddress5 IN ('nan', 'NaN', 'NaT', 'null')) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE regexp_full_match(shippingAddress5, '[\t\n\x0B\f\r\p{Z}]*')) AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'billingPhone' AS column_name, count(*) AS rows, count(*) - count(billingPhone) AS nulls, CAST(0 AS BIGINT) AS tokens, CAST(0 AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'payMethod' AS column_name, count(*) AS rows, count(*) - count(payMethod) AS nulls, CAST(count(*) FILTER (WHERE payMethod IN ('nan', 'NaN', 'NaT', 'null')) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE regexp_full_match(payMethod, '[\t\n\x0B\f\r\p{Z}]*')) AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'unitPrice' AS column_name, count(*) AS rows, count(*) - count(unitPrice) AS nulls, CAST(0 AS BIGINT) AS tokens, CAST(0 AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'sellerDiscountTotal' AS column_name, count(*) AS rows, count(*) - count(sellerDiscountTotal) AS nulls, CAST(0 AS BIGINT) AS tokens, CAST(0 AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'shippingFee' AS column_name, count(*) AS rows, count(*) - count(shippingFee) AS nulls, CAST(0 AS BIGINT) AS tokens, CAST(0 AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'status' AS column_name, count(*) AS rows, count(*) - count(status) AS nulls, CAST(count(*) FILTER (WHERE status IN ('nan', 'NaN', 'NaT', 'null')) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE regexp_full_match(status, '[\t\n\x0B\f\r\p{Z}]*')) AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'buyerFailedDeliveryReturnInitiator' AS column_name, count(*) AS rows, count(*) - count(buyerFailedDeliveryReturnInitiator) AS nulls, CAST(count(*) FILTER (WHERE buyerFailedDeliveryReturnInitiator IN ('nan', 'NaN', 'NaT', 'null')) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE regexp_full_match(buyerFailedDeliveryReturnInitiator, '[\t\n\x0B\f\r\p{Z}]*')) AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'buyerFailedDeliveryReason' AS column_name, count(*) AS rows, count(*) - count(buyerFailedDeliveryReason) AS nulls, CAST(count(*) FILTER (WHERE buyerFailedDeliveryReason IN ('nan', 'NaN', 'NaT', 'null')) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE regexp_full_match(buyerFailedDeliveryReason, '[\t\n\x0B\f\r\p{Z}]*')) AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'sellerNote' AS column_name, count(*) AS rows, count(*) - count(sellerNote) AS nulls, CAST(count(*) FILTER (WHERE sellerNote IN ('nan', 'NaN', 'NaT', 'null')) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE regexp_full_match(sellerNote, '[\t\n\x0B\f\r\p{Z}]*')) AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'sellerSku' AS column_name, count(*) AS rows, count(*) - count(sellerSku) AS nulls, CAST(count(*) FILTER (WHERE sellerSku IN ('nan', 'NaN', 'NaT', 'null')) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE regexp_full_match(sellerSku, '[\t\n\x0B\f\r\p{Z}]*')) AS BIGINT) AS blanks FROM order_lines
UNION ALL
SELECT 'itemName' AS column_name, count(*) AS rows, count(*) - count(itemName) AS nulls, CAST(count(*) FILTER (WHERE itemName IN ('nan', 'NaN', 'NaT', 'null')) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE regexp_full_match(itemName, '[\t\n\x0B\f\r\p{Z}]*')) AS BIGINT) AS blanks FROM order_lines
