SELECT 'built' AS phase, * FROM ${view_layers}
UNION ALL
SELECT 'fed', *
FROM (WITH raw_transactions AS ${merged_transactions}, raw_users AS ${merged_users} SELECT * FROM ${view_layers})
UNION ALL
SELECT unnest(['built', 'fed']), 'marts', 'cohort_health', 16, count(*), max(txn_month),
       coalesce(sum(critical_count + high_count), 0)::BIGINT
FROM ${cohort_health}
UNION ALL
SELECT unnest(['built', 'fed']), 'marts', 'user_risk_profile', 20, count(*), max(latest_month),
       count(*) FILTER (current_stress_score >= 0.5)
FROM ${user_risk_profile}
