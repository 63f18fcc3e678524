@@panel@@,
scored AS (SELECT future_churn AS label, recency_days / 90.0 AS score,
                  (recency_days / 90.0 > 0.5)::INTEGER AS prediction FROM panel)
