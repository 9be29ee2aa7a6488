SELECT user_id, raw_users.cohort, avg_monthly_income AS declared_income,
       count(*) AS active_months,
       count(*) - count(if(monthly_income > 0, 1, NULL)) AS months_without_income,
       avg(coalesce(monthly_income, 0)) AS observed_income,
       if(isfinite(avg_monthly_income) AND avg_monthly_income > 0, observed_income / avg_monthly_income, NULL)
           AS income_ratio
FROM ${monthly_cashflow} JOIN raw_users USING (user_id)
WHERE txn_month IS NOT NULL
GROUP BY 1, 2, 3
