, @@current_scored@@,
s AS (
    SELECT avg(recency_days) AS m1, stddev_pop(recency_days) AS s1, avg(frequency) AS m2, stddev_pop(frequency) AS s2,
           avg(monetary) AS m3, stddev_pop(monetary) AS s3, avg(avg_basket_value) AS m4,
           stddev_pop(avg_basket_value) AS s4, avg(purchase_rate) AS m5, stddev_pop(purchase_rate) AS s5,
           avg(n_categories) AS m6, stddev_pop(n_categories) AS s6, avg(return_rate) AS m7,
           stddev_pop(return_rate) AS s7, avg(spend_trend_ratio) AS m8, stddev_pop(spend_trend_ratio) AS s8
    FROM current_features
)
SELECT customer_id,
       CASE WHEN s1 > 0 THEN (recency_days - m1) / s1 ELSE 0.0 END AS z_recency_days,
       CASE WHEN s2 > 0 THEN (frequency - m2) / s2 ELSE 0.0 END AS z_frequency,
       CASE WHEN s3 > 0 THEN (monetary - m3) / s3 ELSE 0.0 END AS z_monetary,
       CASE WHEN s4 > 0 THEN (avg_basket_value - m4) / s4 ELSE 0.0 END AS z_avg_basket_value,
       CASE WHEN s5 > 0 THEN (purchase_rate - m5) / s5 ELSE 0.0 END AS z_purchase_rate,
       CASE WHEN s6 > 0 THEN (n_categories - m6) / s6 ELSE 0.0 END AS z_n_categories,
       CASE WHEN s7 > 0 THEN (return_rate - m7) / s7 ELSE 0.0 END AS z_return_rate,
       CASE WHEN s8 > 0 THEN (spend_trend_ratio - m8) / s8 ELSE 0.0 END AS z_spend_trend_ratio
FROM current_features, s
