WITH months AS (
    SELECT *, [(n + 1) / (active_users + 4) FOR n IN [critical_count, high_count, moderate_count, low_count]] AS shares
    FROM ${cohort_health}
    WHERE txn_month IS NOT NULL
), paired AS (
    SELECT *, lag(txn_month) OVER history AS previous_month, lag(shares) OVER history AS previous
    FROM months
    WINDOW history AS (PARTITION BY cohort ORDER BY txn_month)
)
SELECT cohort, txn_month, previous_month, active_users,
       list_sum([(shares[i] - previous[i]) * ln(shares[i] / previous[i]) FOR i IN range(1, 5)]) AS stability_index
FROM paired
