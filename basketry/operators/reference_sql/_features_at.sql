feat_lines AS (
    SELECT o.T0, l.* FROM obs_dates o JOIN clean_lines l ON l.order_date <= o.T0
),
feat_agg AS (
    SELECT T0, customer_id,
           count(DISTINCT order_id) FILTER (WHERE NOT is_return) AS freq,
           sum(line_revenue) FILTER (WHERE NOT is_return) AS mon,
           count(line_revenue) FILTER (WHERE NOT is_return) AS items,
           min(order_date) FILTER (WHERE NOT is_return) AS first_p,
           max(order_date) FILTER (WHERE NOT is_return) AS last_p,
           count(*) FILTER (WHERE is_return) AS nret,
           sum(line_revenue) FILTER (WHERE NOT is_return AND order_date > T0 - 30) AS s30,
           count(DISTINCT category) FILTER (WHERE NOT is_return) AS ncat
    FROM feat_lines GROUP BY T0, customer_id
),
feat_base AS (
    SELECT c.customer_id, c.value_tier, c.signup_date, c.region, o.T0,
           coalesce(a.freq, 0) > 0 AS buyer, coalesce(a.freq, 0)::BIGINT AS frequency,
           a.mon, a.items, a.first_p, a.last_p, a.nret, a.s30, a.ncat
    FROM obs_dates o JOIN customers c ON c.signup_date <= o.T0
    LEFT JOIN feat_agg a ON a.customer_id = c.customer_id AND a.T0 = o.T0
),
feat_cols AS (
    SELECT customer_id, value_tier, signup_date, region,
           CASE WHEN buyer THEN last_p END AS last_purchase,
           CASE WHEN buyer THEN first_p END AS first_purchase,
           frequency,
           CASE WHEN buyer THEN coalesce(mon, 0.0) ELSE 0.0 END AS monetary,
           CASE WHEN buyer THEN coalesce(mon, 0.0) / frequency ELSE 0.0 END AS avg_basket_value,
           CASE WHEN buyer THEN coalesce(ncat, 0) ELSE 0 END::BIGINT AS n_categories,
           CASE WHEN buyer THEN coalesce(items, 0) ELSE 0 END::BIGINT AS n_line_items,
           (CASE WHEN buyer THEN T0 - last_p ELSE T0 - signup_date END)::INTEGER AS recency_days,
           (CASE WHEN buyer THEN last_p - first_p ELSE 0 END)::INTEGER AS tenure_days,
           (CASE WHEN buyer THEN T0 - first_p END)::INTEGER AS purchase_span_days,
           CASE WHEN buyer THEN 30.0 * frequency / greatest(T0 - first_p, 1) ELSE 0.0 END AS purchase_rate,
           CASE WHEN buyer THEN coalesce(nret, 0) ELSE 0 END::BIGINT AS n_returns,
           CASE WHEN buyer THEN coalesce(nret, 0) ELSE 0 END / greatest(frequency, 1) AS return_rate,
           CASE WHEN buyer THEN coalesce(s30, 0.0) ELSE 0.0 END AS spend_last_30d,
           T0
    FROM feat_base
),
feat AS (
    SELECT * EXCLUDE (T0),
           CASE WHEN frequency > 0 AND monetary * 30.0 / greatest(purchase_span_days, 30) <> 0
                THEN spend_last_30d / (monetary * 30.0 / greatest(purchase_span_days, 30)) ELSE 0.0 END
               AS spend_trend_ratio,
           T0
    FROM feat_cols
)
