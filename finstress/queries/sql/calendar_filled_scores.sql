-- A credit of zero in every month of a user's span fills the gaps and turns missing income into 0.
WITH standard AS (SELECT * FROM ${stress_scores} WHERE txn_month IS NOT NULL),
raw_transactions AS (
    SELECT * FROM raw_transactions WHERE transaction_date IS NOT NULL
    UNION ALL BY NAME
    SELECT user_id, unnest(generate_series(min(txn_month), max(txn_month), INTERVAL 1 MONTH))::DATE AS transaction_date,
           0e0 AS amount, 'credit' AS transaction_type
    FROM standard
    GROUP BY user_id
)
SELECT user_id, txn_month, standard.user_id IS NULL AS is_filled, filled.monthly_income, filled.income_drop_flag,
       filled.behavioral_stress_score AS filled_score, filled.stress_band AS filled_band,
       standard.behavioral_stress_score AS standard_score
FROM ${stress_scores} AS filled LEFT JOIN standard USING (user_id, txn_month)
