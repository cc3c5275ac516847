-- Pairs of stock codes that share orders.
WITH held AS (
  SELECT DISTINCT orderNumber, sellerSku FROM order_lines
  WHERE deliveryType IS NOT NULL AND createTime IS NOT NULL AND orderNumber IS NOT NULL AND sellerSku IS NOT NULL
),
each_sku AS (SELECT sellerSku, count(*) AS n FROM held GROUP BY sellerSku),
pairs AS (
  SELECT a.sellerSku AS sku_a, b.sellerSku AS sku_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.orderNumber = b.orderNumber AND a.sellerSku < b.sellerSku
  GROUP BY 1, 2
)
SELECT sku_a, sku_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT orderNumber) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN each_sku a ON a.sellerSku = sku_a JOIN each_sku b ON b.sellerSku = sku_b
