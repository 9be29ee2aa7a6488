SELECT txn_month, cohort, avg_stress_score AS avg_stress
FROM ${cohort_health}
ORDER BY txn_month NULLS LAST, cohort NULLS LAST
