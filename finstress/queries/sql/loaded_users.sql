SELECT f[1] AS user_id, f[2] AS cohort, f[3] AS state, try_cast(f[4] AS INTEGER) AS age,
       try_cast(f[5] AS DOUBLE) AS avg_monthly_income, try_cast(f[6] AS DOUBLE) AS income_stability,
       try_cast(f[7] AS DOUBLE) AS stress_score_base, try_cast(f[8] AS DOUBLE) AS high_risk_cat_prob,
       try_cast(f[9] AS DATE) AS created_at
FROM ${judged_lines}
WHERE table_name = 'user_csv_lines' AND reason IS NULL
