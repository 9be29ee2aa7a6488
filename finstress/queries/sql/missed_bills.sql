WITH paid AS (
    SELECT user_id, txn_month, category, sum(cents) AS cents
    FROM ${staged_cents}
    WHERE transaction_type = 'debit' AND category IN ('rent', 'utilities')
    GROUP BY ALL
    HAVING sum(cents) > 0
), due AS (
    SELECT user_id, (txn_month + to_months(ahead))::DATE AS txn_month, category, avg(cents) / 100 AS usual_amount
    FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM paid)
    GROUP BY 1, 2, 3
    HAVING count(*) = 3
)
SELECT user_id, txn_month, category, usual_amount, behavioral_stress_score, stress_band
FROM due ANTI JOIN paid USING (user_id, txn_month, category) JOIN ${stress_scores} USING (user_id, txn_month)
