-- Returned or failed-delivery lines per stock code and reason, with their share of the code's lines.
WITH per_sku AS (SELECT sellerSku, count(*) AS n FROM prepared_lines GROUP BY sellerSku)
SELECT p.sellerSku, p.buyerFailedDeliveryReason AS reason, count(*) AS returned_lines,
       count(*) / max(s.n)::DOUBLE AS share_of_lines
FROM prepared_lines p JOIN per_sku s USING (sellerSku)
WHERE p.status IN ('returned', 'failed_delivery')
GROUP BY p.sellerSku, p.buyerFailedDeliveryReason
