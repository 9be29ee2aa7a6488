WITH months AS (
    SELECT *, lead(txn_month) OVER history AS next_month, row_number() OVER history AS place
    FROM ${stress_scores}
    WHERE txn_month IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY txn_month)
), stressed AS (
    SELECT *, place - row_number() OVER (PARTITION BY user_id ORDER BY txn_month) AS episode
    FROM months
    WHERE stress_band IN ('CRITICAL', 'HIGH')
)
SELECT user_id, min(txn_month) AS start_month, max(txn_month) AS end_month, count(*) AS episode_months,
       max(behavioral_stress_score) AS peak_score, sum(payday_loan_count)::BIGINT AS payday_loans,
       last(next_month ORDER BY txn_month) AS recovered_month
FROM stressed
GROUP BY user_id, episode
