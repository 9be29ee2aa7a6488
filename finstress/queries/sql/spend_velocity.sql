WITH terms AS (
    SELECT *, if(transaction_type = 'debit', cents, 0) AS debit, if(transaction_type = 'credit', cents, 0) AS credit
    FROM ${staged_cents}
)
SELECT transaction_id, user_id, transaction_date, txn_month, category, amount, transaction_type, is_high_risk,
       sum(debit) OVER last_7 / 100 AS rolling_7d_spend,
       sum(debit) OVER last_30 / 100 AS rolling_30d_spend,
       sum(credit) OVER last_30 / 100 AS rolling_30d_income,
       count(*) OVER last_7 AS rolling_7d_txn_count,
       sum(risky_cents) OVER last_30 / 100 AS rolling_30d_high_risk_spend,
       (sum(debit) OVER last_7 - sum(debit) OVER earlier_7) / 100 AS spend_acceleration_7d
FROM terms
WINDOW history AS (PARTITION BY user_id ORDER BY transaction_date NULLS LAST, transaction_id),
       last_7 AS (history ROWS 6 PRECEDING),
       last_30 AS (history ROWS 29 PRECEDING),
       earlier_7 AS (history ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING)
