WITH loans AS (
    SELECT *, transaction_date - lag(transaction_date) OVER (PARTITION BY user_id ORDER BY transaction_date) AS gap
    FROM ${staged_cents}
    WHERE category = 'payday_loan' AND transaction_date IS NOT NULL
), chained AS (
    SELECT *, count(if(gap > 30, 1, NULL)) OVER (PARTITION BY user_id ORDER BY transaction_date) AS chain FROM loans
)
SELECT user_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date, count(*) AS loan_count,
       sum(cents) / 100 AS total_amount
FROM chained
GROUP BY user_id, chain
HAVING count(*) > 1
