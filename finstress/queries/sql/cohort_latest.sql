SELECT cohort, arg_max(COLUMNS(* EXCLUDE (cohort)), txn_month)
FROM ${cohort_health}
WHERE cohort IS NOT NULL AND txn_month IS NOT NULL
GROUP BY cohort
