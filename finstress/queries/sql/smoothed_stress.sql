SELECT user_id, txn_month, behavioral_stress_score,
       list_reduce(list(behavioral_stress_score) OVER (PARTITION BY user_id ORDER BY txn_month),
                   lambda trend, score: (trend + score) / 2) AS smoothed_score
FROM ${stress_scores}
WHERE txn_month IS NOT NULL
