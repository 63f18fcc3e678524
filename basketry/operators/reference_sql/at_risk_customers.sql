, @@stand_in_segments@@
SELECT customer_id, segment, value_tier, region, recency_days, frequency, monetary, RFM_score
FROM segmented WHERE is_churned = 0 ORDER BY RFM_score, customer_id LIMIT 25
