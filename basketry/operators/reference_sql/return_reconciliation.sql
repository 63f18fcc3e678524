SELECT order_id, product_id, purchased_units, returned_units, gross_revenue, refunded_revenue,
       gross_revenue - refunded_revenue AS net_revenue,
       CASE WHEN purchases = 0 THEN 'unmatched' WHEN returned_units > purchased_units THEN 'excess' ELSE 'matched' END AS status
FROM (
    SELECT order_id, product_id,
           coalesce(sum(quantity) FILTER (NOT is_return), 0) AS purchased_units,
           coalesce(sum(quantity) FILTER (is_return), 0) AS returned_units,
           coalesce(sum(line_revenue) FILTER (NOT is_return), 0) AS gross_revenue,
           -coalesce(sum(line_revenue) FILTER (is_return), 0) AS refunded_revenue,
           count(*) FILTER (NOT is_return) AS purchases
    FROM clean_lines GROUP BY order_id, product_id HAVING bool_or(is_return)
)
