, @@stand_in@@, @@ap_steps@@
SELECT 'stand_in_recency' AS model, score::DOUBLE AS threshold,
       CASE WHEN N > 0 THEN cum_neg / N END AS fpr, CASE WHEN P > 0 THEN cum_pos / P END AS tpr
FROM cum ORDER BY threshold DESC
