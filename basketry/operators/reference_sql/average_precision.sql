, @@stand_in@@, @@ap_steps@@
SELECT (SELECT count(*) FILTER (WHERE label = 1) FROM scored)::BIGINT AS positives,
       CASE WHEN max(P) > 0 THEN sum(pos * cum_pos / (cum_pos + cum_neg)) / max(P) END AS average_precision
FROM cum
