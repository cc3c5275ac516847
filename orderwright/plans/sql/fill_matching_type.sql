-- A numeric fill of a text column changes no row.
SELECT * FROM order_lines
