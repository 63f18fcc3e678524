@@snapshot_grid@@,
obs_dates AS (SELECT T0 FROM snapshots),
@@features_at@@,
panel AS (
    SELECT f.* EXCLUDE (T0),
           CASE WHEN EXISTS (SELECT 1 FROM purchase_lines p WHERE p.customer_id = f.customer_id
                              AND p.order_date > f.T0 AND p.order_date <= f.T0 + 90) THEN 0 ELSE 1 END
               ::INTEGER AS future_churn,
           f.T0
    FROM feat f WHERE f.frequency >= 1 AND f.recency_days <= 90
)
