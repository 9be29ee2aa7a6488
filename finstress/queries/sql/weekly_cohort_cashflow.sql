WITH weeks AS (
    SELECT cohort, txn_week, count(DISTINCT user_id) AS active_users, count(*) AS txn_count,
           sum(if(is_income = 1, cents, NULL)) / 100 AS weekly_income,
           sum(if(transaction_type = 'debit', cents, NULL)) / 100 AS weekly_spend,
           sum(if(is_high_risk = 1, cents, NULL)) / 100 AS high_risk_spend,
           sum(if(transaction_type = 'debit', cents, NULL)) AS spend_cents
    FROM ${staged_cents}
    WHERE txn_week IS NOT NULL
    GROUP BY 1, 2
)
SELECT weeks.* EXCLUDE (spend_cents), (weeks.spend_cents - earlier.spend_cents) / 100 AS spend_wow_delta
FROM weeks
LEFT JOIN weeks AS earlier ON earlier.cohort IS NOT DISTINCT FROM weeks.cohort AND earlier.txn_week = weeks.txn_week - 7
