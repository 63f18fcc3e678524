SELECT DISTINCT order_id, customer_id, order_date, product_id, category, quantity, unit_price, region
FROM order_lines
