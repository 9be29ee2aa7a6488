-- Monthly cash flow, followed by its income and spend in exact cents.
SELECT user_id, txn_month, any_value(cohort) AS cohort, any_value(state) AS state,
       sum(if(is_income = 1, cents, NULL)) / 100 AS monthly_income,
       sum(is_income)::BIGINT AS income_events,
       sum(if(transaction_type = 'debit', cents, NULL)) / 100 AS monthly_spend,
       sum(if(is_high_risk = 1, cents, NULL)) / 100 AS high_risk_spend,
       count(if(category = 'payday_loan', 1, NULL)) AS payday_loan_count,
       sum(if(transaction_type = 'debit' AND isodow(transaction_date) > 5, cents, NULL)) / 100 AS weekend_spend,
       sum(if(category = 'atm_cash', cents, NULL)) / 100 AS atm_spend,
       sum(if(is_income = 1, cents, NULL)) AS income,
       sum(if(transaction_type = 'debit', cents, NULL)) AS spend
FROM ${staged_cents}
GROUP BY user_id, txn_month
