-- Lines dropped for a null required field, with the null columns named.
SELECT *, concat_ws(',', CASE WHEN deliveryType IS NULL THEN 'deliveryType' END,
                         CASE WHEN createTime IS NULL THEN 'createTime' END,
                         CASE WHEN orderNumber IS NULL THEN 'orderNumber' END) AS missing
FROM order_lines
WHERE deliveryType IS NULL OR createTime IS NULL OR orderNumber IS NULL
