-- Lines before and after the required-field filter, and orders after the roll-up.
SELECT count(*) AS raw_lines,
       count(*) FILTER (WHERE deliveryType IS NOT NULL AND createTime IS NOT NULL AND orderNumber IS NOT NULL) AS kept_lines,
       count(*) - count(*) FILTER (WHERE deliveryType IS NOT NULL AND createTime IS NOT NULL AND orderNumber IS NOT NULL) AS dropped_lines,
       count(DISTINCT orderNumber) FILTER (WHERE deliveryType IS NOT NULL AND createTime IS NOT NULL AND orderNumber IS NOT NULL) AS orders
FROM order_lines
