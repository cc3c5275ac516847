-- Lines and revenue per stock code and order date over the prepared lines.
SELECT sellerSku,
       CAST(CASE WHEN regexp_full_match(createTime, '[0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}')
                 THEN try_strptime(createTime, '%d %b %Y %H:%M') END AS DATE) AS order_date,
       count(*) AS lines, CAST(sum(unitPrice) AS BIGINT) AS revenue
FROM prepared_lines
GROUP BY 1, 2
