SELECT o.order_id, o.customer_id, o.order_date, o.product_id, o.category, o.quantity, o.unit_price, o.region,
       o.exported_at AT TIME ZONE 'UTC' AS exported_at,
       CASE WHEN c.customer_id IS NULL AND p.product_id IS NULL THEN 'unknown_customer_and_product'
            WHEN c.customer_id IS NULL THEN 'unknown_customer'
            ELSE 'unknown_product' END AS reason
FROM order_lines o
LEFT JOIN (SELECT DISTINCT customer_id FROM customers) c ON o.customer_id = c.customer_id
LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON o.product_id = p.product_id
WHERE c.customer_id IS NULL OR p.product_id IS NULL
