-- Per delivery month, zero-filled order counts per delivery year.
SELECT CAST(month(delivered_date) AS INTEGER) AS month,
       CAST(sum(CASE WHEN year(delivered_date) = 2020 THEN 1 ELSE 0 END) AS BIGINT) AS sum_order_2020,
       CAST(sum(CASE WHEN year(delivered_date) = 2021 THEN 1 ELSE 0 END) AS BIGINT) AS sum_order_2021,
       CAST(sum(CASE WHEN year(delivered_date) = 2022 THEN 1 ELSE 0 END) AS BIGINT) AS sum_order_2022
FROM clean_orders GROUP BY 1
