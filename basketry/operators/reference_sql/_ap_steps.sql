steps AS (
    SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM scored GROUP BY score
),
cum AS (
    SELECT *, sum(pos) OVER (ORDER BY score DESC) AS cum_pos, sum(neg) OVER (ORDER BY score DESC) AS cum_neg,
           (SELECT count(*) FILTER (WHERE label = 1) FROM scored) AS P,
           (SELECT count(*) FILTER (WHERE label = 0) FROM scored) AS N
    FROM steps
)
