, @@stand_in_segments@@
SELECT segment, count(*)::BIGINT AS n_customers,
       sign(avg(recency_days)) * floor(abs(avg(recency_days)) * 100 + 0.5) / 100 AS avg_recency,
       sign(avg(frequency)) * floor(abs(avg(frequency)) * 100 + 0.5) / 100 AS avg_frequency,
       sign(avg(monetary)) * floor(abs(avg(monetary)) * 100 + 0.5) / 100 AS avg_monetary,
       sign(avg(is_churned)) * floor(abs(avg(is_churned)) * 100 + 0.5) / 100 AS churn_rate
FROM segmented GROUP BY segment ORDER BY avg_monetary DESC
