, per_product AS (
    SELECT product_id, sum(line_revenue) AS revenue, sum(quantity)::BIGINT AS units,
           count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS buyers
    FROM purchase_lines GROUP BY product_id
),
ranked AS (SELECT *, (rank() OVER (ORDER BY revenue DESC NULLS LAST))::INTEGER AS revenue_rank FROM per_product)
SELECT r.product_id, p.product_name, p.category AS catalog_category, r.revenue, r.units, r.orders,
       r.buyers, r.revenue_rank
FROM ranked r LEFT JOIN products p ON r.product_id = p.product_id
ORDER BY r.revenue DESC NULLS LAST, r.product_id
LIMIT 20
