, dedup AS (
    SELECT DISTINCT order_id, customer_id, order_date, product_id, category, quantity, unit_price, region
    FROM order_lines
),
fences AS (
    SELECT greatest(q1 - 3 * (q3 - q1), 0) AS lo, q3 + 3 * (q3 - q1) AS hi
    FROM (SELECT quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3 FROM dedup)
)
SELECT
    (SELECT count(*) FROM order_lines)::BIGINT AS rows_in,
    (SELECT count(*) FROM dedup)::BIGINT AS rows_out,
    ((SELECT count(*) FROM order_lines) - (SELECT count(*) FROM dedup))::BIGINT AS duplicates_removed,
    (SELECT count(*) FILTER (WHERE quantity < 0) FROM dedup)::BIGINT AS negative_quantity_rows_fixed,
    MAP {'region': (SELECT count(*) FILTER (WHERE region IS NULL) FROM dedup)::BIGINT} AS nulls_filled,
    (SELECT count(*) FILTER (WHERE unit_price < lo OR unit_price > hi) FROM dedup, fences)::BIGINT
        AS outliers_capped,
    CASE WHEN (SELECT count(*) FROM order_lines) = 0 THEN 0.0
         ELSE 100.0 * (1 - (SELECT count(*) FROM dedup) / (SELECT count(*) FROM order_lines)) END
        AS pct_removed
