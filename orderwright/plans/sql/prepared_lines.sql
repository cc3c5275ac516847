-- Order lines after the required-field filter and the per-line fills.
SELECT orderItemId, orderNumber, deliveryType, createTime, updateTime,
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
       coalesce(sellerNote, '') AS sellerNote,
       sellerSku, itemName
FROM order_lines
WHERE deliveryType IS NOT NULL AND createTime IS NOT NULL AND orderNumber IS NOT NULL
