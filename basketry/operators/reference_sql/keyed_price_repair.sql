, rated AS (
    SELECT o.*, CASE WHEN unit_price > 0 AND list_price > 0 THEN unit_price / list_price END AS ratio
    FROM order_lines o LEFT JOIN products p ON p.product_id = o.product_id
),
factors AS (SELECT *, CASE WHEN ratio ^ 2 > 1000 THEN 100 WHEN ratio ^ 2 > 10 THEN 10 ELSE 1 END AS factor FROM rated)
SELECT order_id, customer_id, order_date, product_id, category, quantity,
       CASE WHEN factor = 1 THEN unit_price ELSE floor(unit_price / factor * 100 + 0.5) / 100 END AS unit_price,
       region, exported_at, unit_price AS keyed_price, factor
FROM factors
