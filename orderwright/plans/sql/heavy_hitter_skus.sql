-- The 20 stock codes with the most lines, ties by code.
SELECT sellerSku, count(*) AS lines_estimate FROM order_lines
GROUP BY sellerSku ORDER BY lines_estimate DESC, sellerSku NULLS FIRST LIMIT 20
