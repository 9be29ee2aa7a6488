WITH raw_transactions AS ${merged_transactions}, raw_users AS ${merged_users}
SELECT * FROM ${cohort_health}
