, lines AS (
    SELECT order_date, quantity * unit_price AS revenue, min(exported_at) AS first_exported_at
    FROM order_lines WHERE quantity >= 0
    GROUP BY order_id, customer_id, order_date, product_id, category, quantity, unit_price, region
),
days AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, first_exported_at::DATE AS export_date,
           count(*) AS lines_added, coalesce(sum(revenue), 0) AS revenue_added
    FROM lines GROUP BY ALL
)
SELECT *, sum(revenue_added) OVER (PARTITION BY order_month ORDER BY export_date) AS known_revenue,
       sum(revenue_added) OVER (PARTITION BY order_month ORDER BY export_date)
           / nullif(sum(revenue_added) OVER (PARTITION BY order_month), 0) AS known_share
FROM days
