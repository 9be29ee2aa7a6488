WITH raw_transactions AS ${loaded_transactions}, raw_users AS ${loaded_users}
SELECT * FROM ${cohort_health}
