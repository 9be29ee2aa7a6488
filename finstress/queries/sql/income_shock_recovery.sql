WITH signals AS ${income_signals}
SELECT shock.user_id, shock.txn_month AS shock_month, shock.cohort, shock.monthly_income AS shock_income,
       shock.income_avg_3m AS baseline_income, min(later.txn_month) AS recovery_month,
       datediff('month', shock.txn_month, min(later.txn_month))::INTEGER AS months_to_recover
FROM signals AS shock
LEFT JOIN signals AS later
       ON later.user_id = shock.user_id AND later.txn_month > shock.txn_month
      AND later.monthly_income > shock.income_avg_3m - 1e-4
WHERE shock.txn_month IS NOT NULL AND shock.income_drop_flag = 1 AND shock.consecutive_low_income = 0
GROUP BY 1, 2, 3, 4, 5
