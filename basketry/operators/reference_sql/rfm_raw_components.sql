SELECT customer_id,
       datediff('day', max(order_date), (SELECT max(order_date) FROM clean_lines))::INTEGER AS recency_days,
       count(DISTINCT order_id)::BIGINT AS frequency,
       sign(sum(line_revenue)) * floor(abs(sum(line_revenue)) * 100 + 0.5) / 100 AS monetary
FROM purchase_lines GROUP BY customer_id
