daily AS (
    SELECT d::DATE AS date, coalesce(r.revenue, 0.0) AS revenue
    FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM purchase_lines) b,
         generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
    LEFT JOIN (SELECT order_date, sum(line_revenue) AS revenue FROM purchase_lines GROUP BY order_date) r
        ON r.order_date = g.d::DATE
),
framed AS (
    SELECT date, revenue,
           (isodow(date) - 1)::INTEGER AS dow, month(date)::INTEGER AS month,
           (isodow(date) >= 6)::INTEGER AS is_weekend, dayofyear(date)::INTEGER AS day_of_year,
           lag(revenue, 1) OVER w AS lag_1, lag(revenue, 7) OVER w AS lag_7,
           lag(revenue, 14) OVER w AS lag_14, lag(revenue, 28) OVER w AS lag_28,
           CASE WHEN count(revenue) OVER w7 = 7 THEN avg(revenue) OVER w7 END AS rolling_mean_7,
           CASE WHEN count(revenue) OVER w7 = 7 THEN stddev_samp(revenue) OVER w7 END AS rolling_std_7,
           CASE WHEN count(revenue) OVER w14 = 14 THEN avg(revenue) OVER w14 END AS rolling_mean_14,
           CASE WHEN count(revenue) OVER w14 = 14 THEN stddev_samp(revenue) OVER w14 END AS rolling_std_14,
           CASE WHEN count(revenue) OVER w30 = 30 THEN avg(revenue) OVER w30 END AS rolling_mean_30,
           CASE WHEN count(revenue) OVER w30 = 30 THEN stddev_samp(revenue) OVER w30 END AS rolling_std_30,
           lag(revenue, 21) OVER w AS lag_21,
           (month(date) IN (11, 12))::INTEGER AS is_holiday_season
    FROM daily
    WINDOW w AS (ORDER BY date),
           w7 AS (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           w14 AS (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
           w30 AS (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
),
framed2 AS (
    SELECT * EXCLUDE (lag_21, is_holiday_season),
           (coalesce(lag_7, 0) + coalesce(lag_14, 0) + coalesce(lag_21, 0) + coalesce(lag_28, 0))
             / nullif((lag_7 IS NOT NULL)::INTEGER + (lag_14 IS NOT NULL)::INTEGER
                      + (lag_21 IS NOT NULL)::INTEGER + (lag_28 IS NOT NULL)::INTEGER, 0) AS same_dow_avg_4wk,
           is_holiday_season
    FROM framed
),
frame AS (
    SELECT *, revenue - lag_7 AS target_residual FROM framed2
    WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND lag_14 IS NOT NULL AND lag_28 IS NOT NULL
      AND rolling_mean_7 IS NOT NULL AND rolling_std_7 IS NOT NULL AND rolling_mean_14 IS NOT NULL
      AND rolling_std_14 IS NOT NULL AND rolling_mean_30 IS NOT NULL AND rolling_std_30 IS NOT NULL
      AND same_dow_avg_4wk IS NOT NULL
),
split AS (
    SELECT *, CASE WHEN date > (SELECT max(date) FROM frame) - 60 THEN 'test' ELSE 'train' END AS split
    FROM frame
)
