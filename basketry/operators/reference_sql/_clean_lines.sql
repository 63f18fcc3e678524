WITH dedup AS (
    SELECT DISTINCT order_id, customer_id, order_date, product_id, category,
           quantity, unit_price, region
    FROM order_lines
),
fences AS (
    SELECT q1, q3, greatest(q1 - 3 * (q3 - q1), 0) AS lo, q3 + 3 * (q3 - q1) AS hi
    FROM (SELECT quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3
          FROM dedup)
),
std AS (
    SELECT d.*,
           regexp_replace(category,
               '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')
               AS stripped
    FROM dedup d
)
SELECT
    order_id, customer_id, order_date, product_id,
    CASE WHEN stripped IS NULL THEN NULL ELSE array_to_string(
        list_transform(regexp_extract_all(stripped, '(\p{L}+|[^\p{L}]+)', 1),
                       lambda x: upper(x[1]) || lower(x[2:])), '') END AS category,
    abs(quantity)::INTEGER AS quantity,
    CASE WHEN unit_price < f.lo THEN f.lo WHEN unit_price > f.hi THEN f.hi ELSE unit_price END
        AS unit_price,
    coalesce(region, 'Unknown') AS region,
    coalesce(quantity < 0, false) AS is_return,
    (CASE WHEN quantity < 0 THEN -1.0 ELSE 1.0 END) * abs(quantity)
        * (CASE WHEN unit_price < f.lo THEN f.lo WHEN unit_price > f.hi THEN f.hi ELSE unit_price END)
        AS line_revenue,
    strftime(order_date, '%Y-%m') AS order_year_month
FROM std CROSS JOIN fences f
