-- Orders, gross and net payment per order date.
SELECT date_key, count(*) AS orders, CAST(sum(Total_payment) AS BIGINT) AS gross,
       CAST(sum(Total_payment + Total_discount) AS BIGINT) AS net
FROM clean_orders GROUP BY date_key ORDER BY date_key
