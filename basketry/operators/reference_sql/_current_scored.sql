obs_dates AS (SELECT max(order_date) AS T0 FROM clean_lines),
@@features_at@@,
churned AS (SELECT * EXCLUDE (T0), (recency_days > 90)::INTEGER AS is_churned FROM feat),
ranked AS (
    SELECT *, count(*) OVER () AS n,
           row_number() OVER (ORDER BY recency_days, customer_id) AS r_r,
           row_number() OVER (ORDER BY frequency, customer_id) AS r_f,
           row_number() OVER (ORDER BY monetary, customer_id) AS r_m
    FROM churned
),
current_features AS (
    SELECT * EXCLUDE (n, r_r, r_f, r_m, f_bin, m_bin, r_bin),
           (6 - r_bin)::INTEGER AS R_score, f_bin::INTEGER AS F_score, m_bin::INTEGER AS M_score,
           (6 - r_bin + f_bin + m_bin)::INTEGER AS RFM_score
    FROM (SELECT *,
                 CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(5.0 * (r_r - 1) / (n - 1))) END AS r_bin,
                 CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(5.0 * (r_f - 1) / (n - 1))) END AS f_bin,
                 CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(5.0 * (r_m - 1) / (n - 1))) END AS m_bin
          FROM ranked)
)
