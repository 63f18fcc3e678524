, dedup AS (
    SELECT DISTINCT order_id, customer_id, order_date, product_id, category, quantity, unit_price, region
    FROM order_lines
),
q AS (SELECT quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3 FROM dedup),
f AS (SELECT q1, q3, q3 - q1 AS iqr, greatest(q1 - 3 * (q3 - q1), 0) AS lower_fence,
             q3 + 3 * (q3 - q1) AS upper_fence FROM q)
SELECT f.*,
       (SELECT count(*) FROM dedup WHERE unit_price < f.lower_fence)::BIGINT AS n_capped_low,
       (SELECT count(*) FROM dedup WHERE unit_price > f.upper_fence)::BIGINT AS n_capped_high,
       (SELECT count(*) FROM dedup WHERE unit_price < f.lower_fence OR unit_price > f.upper_fence)::BIGINT
           AS outliers_capped
FROM f
