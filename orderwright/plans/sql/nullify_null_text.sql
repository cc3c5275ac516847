-- Order lines with the exact text null turned into nulls.
SELECT orderItemId,
       orderNumber,
       CASE WHEN deliveryType IN ('null') THEN NULL ELSE deliveryType END AS deliveryType,
       CASE WHEN createTime IN ('null') THEN NULL ELSE createTime END AS createTime,
       CASE WHEN updateTime IN ('null') THEN NULL ELSE updateTime END AS updateTime,
       CASE WHEN deliveredDate IN ('null') THEN NULL ELSE deliveredDate END AS deliveredDate,
       CASE WHEN customerName IN ('null') THEN NULL ELSE customerName END AS customerName,
       CASE WHEN customerEmail IN ('null') THEN NULL ELSE customerEmail END AS customerEmail,
       CASE WHEN shippingName IN ('null') THEN NULL ELSE shippingName END AS shippingName,
       CASE WHEN shippingAddress IN ('null') THEN NULL ELSE shippingAddress END AS shippingAddress,
       CASE WHEN shippingAddress3 IN ('null') THEN NULL ELSE shippingAddress3 END AS shippingAddress3,
       CASE WHEN shippingAddress4 IN ('null') THEN NULL ELSE shippingAddress4 END AS shippingAddress4,
       CASE WHEN shippingAddress5 IN ('null') THEN NULL ELSE shippingAddress5 END AS shippingAddress5,
       billingPhone,
       CASE WHEN payMethod IN ('null') THEN NULL ELSE payMethod END AS payMethod,
       unitPrice,
       sellerDiscountTotal,
       shippingFee,
       CASE WHEN status IN ('null') THEN NULL ELSE status END AS status,
       CASE WHEN buyerFailedDeliveryReturnInitiator IN ('null') THEN NULL ELSE buyerFailedDeliveryReturnInitiator END AS buyerFailedDeliveryReturnInitiator,
       CASE WHEN buyerFailedDeliveryReason IN ('null') THEN NULL ELSE buyerFailedDeliveryReason END AS buyerFailedDeliveryReason,
       CASE WHEN sellerNote IN ('null') THEN NULL ELSE sellerNote END AS sellerNote,
       CASE WHEN sellerSku IN ('null') THEN NULL ELSE sellerSku END AS sellerSku,
       CASE WHEN itemName IN ('null') THEN NULL ELSE itemName END AS itemName
FROM order_lines
