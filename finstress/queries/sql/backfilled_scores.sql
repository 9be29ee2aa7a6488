SELECT user_id, txn_month, cohort, monthly_income, monthly_spend, behavioral_stress_score, stress_band,
       stress_score_delta, rolling_3m_avg_stress
FROM (SELECT *, false AS restated FROM ${stress_scores} UNION ALL SELECT *, true FROM ${corrected_stress_scores})
WHERE restated = coalesce(txn_month BETWEEN DATE '2024-10-01' AND DATE '2024-12-01', false)
