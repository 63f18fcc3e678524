, monthly AS (
    SELECT order_year_month AS month, sum(line_revenue) AS revenue, count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_id) AS active_customers
    FROM purchase_lines GROUP BY order_year_month
),
with_previous AS (SELECT *, lag(revenue) OVER (ORDER BY month) AS previous FROM monthly)
SELECT month, revenue, orders, active_customers, round(revenue / orders, 2) AS avg_order_value,
       round(100 * (revenue - previous) / nullif(previous, 0), 2) AS mom_growth_pct
FROM with_previous ORDER BY month
