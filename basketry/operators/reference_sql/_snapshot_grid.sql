bounds AS (SELECT min(order_date) + 180 AS lo, max(order_date) - 90 AS hi FROM clean_lines),
snapshots AS (
    SELECT j::INTEGER AS snapshot_index, (lo + (45 * j)::INTEGER) AS T0
    FROM bounds, range(0, CASE WHEN hi >= lo THEN (hi - lo) // 45 + 1 ELSE 0 END) t(j)
)
