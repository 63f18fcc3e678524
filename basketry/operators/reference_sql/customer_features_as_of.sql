, obs_dates AS (SELECT max(order_date) - 180 AS T0 FROM clean_lines),
@@features_at@@
SELECT * EXCLUDE (T0) FROM feat
