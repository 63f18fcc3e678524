, d AS (SELECT DISTINCT order_id, customer_id, order_date, product_id, category, quantity, unit_price, region
        FROM order_lines),
agg AS (
    SELECT customer_id,
           min(order_date) FILTER (WHERE quantity >= 0) AS first_purchase,
           max(order_date) FILTER (WHERE quantity >= 0) AS last_purchase,
           count(DISTINCT order_id) FILTER (WHERE quantity >= 0)::BIGINT AS orders,
           coalesce(sum(quantity * unit_price) FILTER (WHERE quantity >= 0), 0.0) AS gross_revenue,
           count(*) FILTER (WHERE quantity < 0)::BIGINT AS return_lines
    FROM d GROUP BY customer_id
)
SELECT a.*, e.last_exported_at
FROM agg a JOIN (SELECT customer_id, max(exported_at) AT TIME ZONE 'UTC' AS last_exported_at FROM order_lines GROUP BY customer_id) e
  ON a.customer_id = e.customer_id
