, @@stand_in_segments@@,
long AS (
    UNPIVOT clustered ON recency_days::DOUBLE AS recency_days, frequency::DOUBLE AS frequency,
        monetary::DOUBLE AS monetary, avg_basket_value::DOUBLE AS avg_basket_value,
        purchase_rate::DOUBLE AS purchase_rate, n_categories::DOUBLE AS n_categories,
        return_rate::DOUBLE AS return_rate, spend_trend_ratio::DOUBLE AS spend_trend_ratio
    INTO NAME feature VALUE v
),
meds AS (SELECT feature, median(v) AS population_median FROM long GROUP BY feature)
SELECT l.cluster, l.feature, count(*)::BIGINT AS customers, avg(l.v) AS cluster_mean,
       max(m.population_median) AS population_median
FROM long l JOIN meds m ON l.feature = m.feature
GROUP BY l.cluster, l.feature ORDER BY l.cluster, l.feature
