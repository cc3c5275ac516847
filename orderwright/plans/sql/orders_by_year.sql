-- Orders per year of the order date, latest first.
SELECT CAST(year(date_key) AS INTEGER) AS Order_by_year, count(*) AS total
FROM clean_orders GROUP BY 1 ORDER BY 1 DESC NULLS LAST
