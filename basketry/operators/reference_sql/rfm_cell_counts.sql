, @@current_scored@@
SELECT R_score, F_score, M_score, (R_score + F_score + M_score)::INTEGER AS rfm_score,
       count(*)::BIGINT AS customers, avg(is_churned) AS churned_share, avg(monetary) AS avg_monetary
FROM current_features GROUP BY R_score, F_score, M_score
