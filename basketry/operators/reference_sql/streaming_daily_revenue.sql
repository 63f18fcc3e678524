, d AS (SELECT DISTINCT order_id, customer_id, order_date, product_id, category, quantity, unit_price, region
        FROM order_lines)
SELECT order_date, sum(quantity * unit_price) AS gross_revenue, count(*)::BIGINT AS lines,
       count(DISTINCT order_id)::BIGINT AS orders
FROM d WHERE quantity >= 0 GROUP BY order_date
