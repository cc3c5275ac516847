-- Order lines with the exact texts nan, NaN and NaT turned into nulls.
SELECT orderItemId,
       orderNumber,
       CASE WHEN deliveryType IN ('nan', 'NaN', 'NaT') THEN NULL ELSE deliveryType END AS deliveryType,
       CASE WHEN createTime IN ('nan', 'NaN', 'NaT') THEN NULL ELSE createTime END AS createTime,
       CASE WHEN updateTime IN ('nan', 'NaN', 'NaT') THEN NULL ELSE updateTime END AS updateTime,
       CASE WHEN deliveredDate IN ('nan', 'NaN', 'NaT') THEN NULL ELSE deliveredDate END AS deliveredDate,
       CASE WHEN customerName IN ('nan', 'NaN', 'NaT') THEN NULL ELSE customerName END AS customerName,
       CASE WHEN customerEmail IN ('nan', 'NaN', 'NaT') THEN NULL ELSE customerEmail END AS customerEmail,
       CASE WHEN shippingName IN ('nan', 'NaN', 'NaT') THEN NULL ELSE shippingName END AS shippingName,
       CASE WHEN shippingAddress IN ('nan', 'NaN', 'NaT') THEN NULL ELSE shippingAddress END AS shippingAddress,
       CASE WHEN shippingAddress3 IN ('nan', 'NaN', 'NaT') THEN NULL ELSE shippingAddress3 END AS shippingAddress3,
       CASE WHEN shippingAddress4 IN ('nan', 'NaN', 'NaT') THEN NULL ELSE shippingAddress4 END AS shippingAddress4,
       CASE WHEN shippingAddress5 IN ('nan', 'NaN', 'NaT') THEN NULL ELSE shippingAddress5 END AS shippingAddress5,
       billingPhone,
       CASE WHEN payMethod IN ('nan', 'NaN', 'NaT') THEN NULL ELSE payMethod END AS payMethod,
       unitPrice,
       sellerDiscountTotal,
       shippingFee,
       CASE WHEN status IN ('nan', 'NaN', 'NaT') THEN NULL ELSE status END AS status,
       CASE WHEN buyerFailedDeliveryReturnInitiator IN ('nan', 'NaN', 'NaT') THEN NULL ELSE buyerFailedDeliveryReturnInitiator END AS buyerFailedDeliveryReturnInitiator,
       CASE WHEN buyerFailedDeliveryReason IN ('nan', 'NaN', 'NaT') THEN NULL ELSE buyerFailedDeliveryReason END AS buyerFailedDeliveryReason,
       CASE WHEN sellerNote IN ('nan', 'NaN', 'NaT') THEN NULL ELSE sellerNote END AS sellerNote,
       CASE WHEN sellerSku IN ('nan', 'NaN', 'NaT') THEN NULL ELSE sellerSku END AS sellerSku,
       CASE WHEN itemName IN ('nan', 'NaN', 'NaT') THEN NULL ELSE itemName END AS itemName
FROM order_lines
