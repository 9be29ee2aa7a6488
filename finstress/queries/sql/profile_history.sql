SELECT user_id, txn_month, cohort,
       points / 1e4 AS current_stress_score,
       stress_band AS current_stress_band,
       count(*) OVER so_far AS active_months,
       round(sum(points) OVER so_far / active_months) / 1e4 + 0 AS lifetime_avg_stress,
       max(points) OVER so_far / 1e4 AS peak_stress_score,
       count(if(points >= 5000, 1, NULL)) OVER so_far AS high_stress_months,
       (sum(payday_loan_count) OVER so_far)::BIGINT AS total_payday_loans,
       round(1e4 * high_stress_months / active_months) / 1e4 AS stress_persistence_rate,
       round(((5 * points + least(20000, 4000 * total_payday_loans)) * active_months + 30000 * high_stress_months)
             / (10 * active_months)) / 1e4 + 0 AS intervention_priority
FROM ${scored_points}
WHERE txn_month IS NOT NULL
WINDOW so_far AS (PARTITION BY user_id ORDER BY txn_month)
