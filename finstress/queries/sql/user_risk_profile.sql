SELECT user_id, cohort, state,
       txn_month AS latest_month,
       points / 1e4 AS current_stress_score,
       stress_band AS current_stress_band,
       stress_score_delta, rolling_3m_avg_stress, monthly_income, monthly_spend, spend_to_income_ratio, income_cv,
       payday_loan_count, score_spend_pressure, score_income_irregular, score_high_risk_exposure, score_income_shock,
       score_payday_dependency,
       count(txn_month) OVER life AS active_months,
       round(sum(points) OVER life / count(*) OVER life) / 1e4 + 0 AS lifetime_avg_stress,
       max(points) OVER life / 1e4 AS peak_stress_score,
       count(if(points >= 5000, 1, NULL)) OVER life AS high_stress_months,
       (sum(payday_loan_count) OVER life)::BIGINT AS total_payday_loans,
       round(sum(round(spend_to_income_ratio * 1e4)) OVER life / count(spend_to_income_ratio) OVER life) / 1e4 + 0
           AS avg_spend_to_income,
       round(1e4 * high_stress_months / nullif(active_months, 0)) / 1e4 AS stress_persistence_rate,
       round(((5 * points + least(20000, 4000 * total_payday_loans)) * active_months + 30000 * high_stress_months)
             / nullif(10 * active_months, 0)) / 1e4 + 0 AS intervention_priority
FROM ${scored_points}
WINDOW life AS (PARTITION BY user_id)
QUALIFY txn_month IS NOT DISTINCT FROM max(txn_month) OVER life
