-- Version 2: orders dated before 2022 or not delivered are gone.
SELECT * FROM (SELECT * REPLACE (CASE WHEN status = 'delivered' THEN 'Giao hàng thành công' ELSE note END AS note) FROM clean_orders) AS v1 WHERE NOT coalesce(date_key < DATE '2022-01-01' OR status <> 'delivered', false)
