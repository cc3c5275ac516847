-- Order table whose total subtracts the seller discount.
SELECT * REPLACE (Total_payment + Total_discount AS Total_payment) FROM clean_orders
