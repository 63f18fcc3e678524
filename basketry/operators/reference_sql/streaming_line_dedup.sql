SELECT order_id, customer_id, order_date, product_id, category, quantity, unit_price, region,
       min(exported_at) AT TIME ZONE 'UTC' AS first_exported_at
FROM order_lines GROUP BY ALL
