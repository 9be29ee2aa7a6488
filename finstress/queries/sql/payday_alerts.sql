SELECT user_id, txn_month, cohort, state
FROM ${stress_scores}
WHERE txn_month IS NOT NULL AND score_payday_dependency = 1
