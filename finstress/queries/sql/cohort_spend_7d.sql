SELECT cohort, transaction_date + ahead::INTEGER AS last_day, count(*) AS txn_count,
       coalesce(sum(cents), 0) / 100 AS spend, coalesce(sum(risky_cents), 0) / 100 AS high_risk_spend
FROM (SELECT *, unnest(range(7)) AS ahead FROM ${staged_cents})
WHERE transaction_date IS NOT NULL AND transaction_type = 'debit'
GROUP BY 1, 2
