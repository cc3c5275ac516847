-- Order count and total payment per province, highest total first.
SELECT city, count(*) AS Summarize, CAST(sum(Total_payment) AS BIGINT) AS total
FROM clean_orders GROUP BY city ORDER BY total DESC, city NULLS FIRST
