-- Lines listed more than once in one export with different values.
SELECT orderItemId, CAST(exportedAt AS TIMESTAMP) AS exportedAt, count(*) AS listings,
       count(DISTINCT ROW(orderItemId, orderNumber, deliveryType, createTime, updateTime, deliveredDate, customerName, customerEmail, shippingName, shippingAddress, shippingAddress3, shippingAddress4, shippingAddress5, billingPhone, payMethod, unitPrice, sellerDiscountTotal, shippingFee, status, buyerFailedDeliveryReturnInitiator, buyerFailedDeliveryReason, sellerNote, sellerSku, itemName, exportedAt)) AS versions,
       count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS statuses
FROM order_updates
GROUP BY orderItemId, exportedAt
HAVING count(DISTINCT ROW(orderItemId, orderNumber, deliveryType, createTime, updateTime, deliveredDate, customerName, customerEmail, shippingName, shippingAddress, shippingAddress3, shippingAddress4, shippingAddress5, billingPhone, payMethod, unitPrice, sellerDiscountTotal, shippingFee, status, buyerFailedDeliveryReturnInitiator, buyerFailedDeliveryReason, sellerNote, sellerSku, itemName, exportedAt)) > 1
