, per_customer AS (
    SELECT customer_id, sum(line_revenue) AS total_revenue, count(DISTINCT order_id)::BIGINT AS total_orders
    FROM purchase_lines GROUP BY customer_id
)
SELECT customer_id, total_revenue, total_orders,
       (rank() OVER (ORDER BY total_revenue DESC NULLS LAST))::INTEGER AS revenue_rank,
       (ntile(10) OVER (ORDER BY total_revenue DESC NULLS LAST, customer_id))::INTEGER AS revenue_decile
FROM per_customer
ORDER BY total_revenue DESC NULLS LAST, customer_id
LIMIT 20
