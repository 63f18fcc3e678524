, @@current_scored@@
SELECT customer_id, recency_days, frequency, monetary, R_score, F_score, M_score, RFM_score
FROM current_features
