, @@daily@@,
t AS (SELECT revenue AS a, same_dow_avg_4wk AS f, lag_7 AS nf FROM split WHERE split = 'test'),
m AS (SELECT count(*) AS n, avg(abs(a - f)) AS mae, avg(abs(greatest(a, 1) - greatest(f, 1)) / greatest(a, 1)) AS mape,
             avg(abs(a - nf)) AS nmae, avg(abs(greatest(a, 1) - greatest(nf, 1)) / greatest(a, 1)) AS nmape FROM t)
SELECT n::INTEGER AS test_horizon_days,
       sign(mae) * floor(abs(mae) * 100 + 0.5) / 100 AS model_mae,
       sign(mape) * floor(abs(mape) * 10000 + 0.5) / 10000 AS model_mape,
       sign(nmae) * floor(abs(nmae) * 100 + 0.5) / 100 AS naive_mae,
       sign(nmape) * floor(abs(nmape) * 10000 + 0.5) / 10000 AS naive_mape,
       CASE WHEN nmae <> 0 THEN sign(100 * (1 - mae / nmae)) * floor(abs(100 * (1 - mae / nmae)) * 100 + 0.5) / 100
       END AS improvement_vs_baseline_pct
FROM m
