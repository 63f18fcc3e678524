@@current_scored@@,
clustered AS (
    SELECT *, CASE WHEN RFM_score <= 6 THEN 0 WHEN RFM_score <= 9 THEN 1 WHEN RFM_score <= 12 THEN 2 ELSE 3 END
                  ::INTEGER AS cluster
    FROM current_features
),
medians AS (SELECT median(recency_days) AS r, median(frequency) AS f, median(monetary) AS m FROM clustered),
names AS (
    SELECT cluster, count(*)::BIGINT AS customers,
           CASE WHEN avg(recency_days) > 1.5 * max(r) AND avg(monetary) < max(m) THEN 'At Risk / Lapsed'
                WHEN avg(monetary) >= 2 * max(m) AND avg(frequency) >= max(f) THEN 'VIP / Champions'
                WHEN avg(frequency) >= max(f) AND avg(recency_days) <= max(r) THEN 'Loyal Regulars'
                WHEN avg(frequency) < 0.5 * max(f) AND avg(monetary) < 0.5 * max(m) THEN 'Low-Engagement / New'
                ELSE 'Steady / Average' END AS segment
    FROM clustered, medians GROUP BY cluster
),
segmented AS (SELECT c.*, n.segment FROM clustered c JOIN names n ON c.cluster = n.cluster)
