WITH labelled AS ${labelled_scores}
SELECT threshold_pct::INTEGER AS threshold_pct,
       count(*) FILTER (is_stressed) AS true_pos,
       count(*) FILTER (NOT is_stressed) AS false_pos,
       (SELECT count(*) FROM labelled WHERE is_stressed) - true_pos AS false_neg,
       (SELECT count(*) FROM labelled WHERE NOT is_stressed) - false_pos AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif((SELECT count(*) FROM labelled WHERE is_stressed), 0) AS recall_rate
FROM range(101) AS cutoffs (threshold_pct) LEFT JOIN labelled ON points >= 100 * threshold_pct
GROUP BY 1
