, @@panel@@,
per_t0 AS (SELECT T0, count(*)::BIGINT AS rows, sum(future_churn)::BIGINT AS positives FROM panel GROUP BY T0),
numbered AS (SELECT *, row_number() OVER (ORDER BY T0) AS rn, count(*) OVER () AS n FROM per_t0)
SELECT T0,
       CASE WHEN rn <= greatest(1, floor(0.6 * n)) THEN 'train'
            WHEN rn <= greatest(1, floor(0.6 * n)) + greatest(1, floor(0.2 * n)) THEN 'validation'
            ELSE 'test' END AS split,
       rows, positives
FROM numbered ORDER BY T0
