WITH terms AS (
    SELECT *,
           coalesce(if(transaction_type = 'debit', cents, 0), 0) AS debit,
           coalesce(if(transaction_type = 'credit', cents, 0), 0) AS credit,
           coalesce(risky_cents, 0) AS risky
    FROM ${staged_cents}
    WHERE transaction_date IS NOT NULL
)
SELECT transaction_id, user_id, transaction_date,
       sum(debit) OVER last_7 / 100 AS rolling_7d_spend,
       sum(debit) OVER last_30 / 100 AS rolling_30d_spend,
       sum(credit) OVER last_30 / 100 AS rolling_30d_income,
       count(*) OVER last_7 AS rolling_7d_txn_count,
       sum(risky) OVER last_30 / 100 AS rolling_30d_high_risk_spend,
       (sum(debit) OVER last_7 + sum(debit) OVER last_7 - sum(debit) OVER last_14) / 100 AS spend_acceleration_7d
FROM terms
WINDOW history AS (PARTITION BY user_id ORDER BY transaction_date - DATE '1970-01-01'),
       last_7 AS (history RANGE 6 PRECEDING),
       last_14 AS (history RANGE 13 PRECEDING),
       last_30 AS (history RANGE 29 PRECEDING)
