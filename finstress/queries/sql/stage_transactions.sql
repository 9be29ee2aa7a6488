SELECT transaction_id, user_id, transaction_date,
       transaction_date - (day(transaction_date) - 1)::INTEGER AS txn_month,
       transaction_date - (isodow(transaction_date) - 1)::INTEGER AS txn_week,
       isodow(transaction_date) % 7 AS day_of_week,
       merchant_name, category, amount, transaction_type, channel, is_stress_period,
       (transaction_type IS NOT DISTINCT FROM 'credit')::INTEGER AS is_income,
       -- The high-risk categories.
       coalesce(category IN ('payday_loan', 'atm_cash', 'gambling', 'alcohol_tobacco'), false)::INTEGER AS is_high_risk,
       cohort, state, age, avg_monthly_income AS declared_income
FROM raw_transactions JOIN raw_users USING (user_id)
