, cells AS (
    SELECT order_year_month AS month, category, sum(line_revenue) AS revenue,
           count(DISTINCT order_id)::BIGINT AS orders, sum(quantity)::BIGINT AS units
    FROM purchase_lines GROUP BY order_year_month, category
),
shares AS (SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY month) = 0 THEN NULL
                          ELSE 100.0 * revenue / sum(revenue) OVER (PARTITION BY month) END AS x FROM cells)
SELECT month, category, revenue, orders, units, sign(x) * floor(abs(x) * 100 + 0.5) / 100 AS pct_of_month
FROM shares ORDER BY month, category
