, @@stand_in@@, @@ap_steps@@, @@class_counts@@,
auc AS (
    SELECT CASE WHEN max(P) > 0 AND max(N) > 0
                THEN sum(pos * (N - cum_neg) + 0.5 * pos * neg) / (max(P) * max(N)) END AS roc_auc,
           CASE WHEN max(P) > 0 THEN sum(pos * cum_pos / (cum_pos + cum_neg)) / max(P) END AS pr_auc
    FROM cum
)
SELECT 'stand_in_recency' AS model,
       sign(roc_auc) * floor(abs(roc_auc) * 10000 + 0.5) / 10000 AS roc_auc,
       sign(pr_auc) * floor(abs(pr_auc) * 10000 + 0.5) / 10000 AS pr_auc,
       sign(p1) * floor(abs(p1) * 10000 + 0.5) / 10000 AS precision,
       sign(r1) * floor(abs(r1) * 10000 + 0.5) / 10000 AS recall,
       sign(f1) * floor(abs(f1) * 10000 + 0.5) / 10000 AS f1
FROM auc, prf2
