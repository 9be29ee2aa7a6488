SELECT txn_month,
       round(1e4 * sum(COLUMNS('(.*)_count')) / sum(active_users)) / 100 AS "pct_\1",
       round(sum(round(avg_stress_score * 1e4)) / count(*)) / 1e4 + 0 AS platform_stress
FROM ${cohort_health}
GROUP BY txn_month
ORDER BY txn_month NULLS LAST
