SELECT DISTINCT ON (user_id, txn_month)
       user_id, txn_month, transaction_id, transaction_date, rolling_7d_spend, spend_acceleration_7d,
       behavioral_stress_score, stress_band
FROM ${spend_velocity} JOIN ${stress_scores} USING (user_id, txn_month)
WHERE spend_acceleration_7d IS NOT NULL
ORDER BY user_id, txn_month, spend_acceleration_7d DESC, transaction_date, transaction_id
