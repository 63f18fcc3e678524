, per_cat AS (SELECT category, sum(line_revenue) AS category_revenue FROM purchase_lines GROUP BY category)
SELECT category, category_revenue,
       sign(x) * floor(abs(x) * 100 + 0.5) / 100 AS pct_of_total_revenue
FROM (SELECT *, 100.0 * category_revenue / sum(category_revenue) OVER () AS x FROM per_cat)
ORDER BY category_revenue DESC
