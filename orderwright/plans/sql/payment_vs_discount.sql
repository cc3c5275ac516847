-- One point per order.
SELECT Total_payment, Total_discount FROM clean_orders
