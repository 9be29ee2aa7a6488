SELECT *
FROM ${scored_points}
JOIN (SELECT user_id, txn_month, max(is_stress_period) AS is_stressed FROM ${stage_transactions} GROUP BY 1, 2)
USING (user_id, txn_month)
WHERE is_stressed IS NOT NULL
