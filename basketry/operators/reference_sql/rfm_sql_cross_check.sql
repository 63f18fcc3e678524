, @@current_scored@@,
sql_rfm AS (
    SELECT customer_id,
           datediff('day', max(order_date), (SELECT max(order_date) FROM clean_lines))::INTEGER AS recency_days,
           count(DISTINCT order_id)::BIGINT AS frequency,
           sign(sum(line_revenue)) * floor(abs(sum(line_revenue)) * 100 + 0.5) / 100 AS monetary
    FROM purchase_lines GROUP BY customer_id
)
SELECT s.customer_id, s.recency_days, f.recency_days AS feature_recency_days, s.frequency,
       f.frequency AS feature_frequency, s.monetary,
       sign(f.monetary) * floor(abs(f.monetary) * 100 + 0.5) / 100 AS feature_monetary,
       CASE WHEN f.frequency IS NULL THEN 'not_in_features'
            WHEN s.recency_days = f.recency_days AND s.frequency = f.frequency
                 AND s.monetary IS NOT DISTINCT FROM sign(f.monetary) * floor(abs(f.monetary) * 100 + 0.5) / 100
            THEN 'match' ELSE 'mismatch' END AS status
FROM sql_rfm s LEFT JOIN current_features f ON s.customer_id = f.customer_id
