, @@panel@@
SELECT count(*)::BIGINT AS rows, count(DISTINCT T0)::BIGINT AS snapshots,
       count(DISTINCT customer_id)::BIGINT AS customers, avg(future_churn) AS churn_rate
FROM panel
