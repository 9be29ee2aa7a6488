SELECT transaction_id AS first_id, * EXCLUDE (transaction_id),
       count(*) OVER alike AS copies,
       CASE WHEN isfinite(amount) THEN round(amount * 100) * (copies - 1) / 100 END AS excess_amount
FROM raw_transactions
WHERE transaction_date IS NOT NULL
WINDOW alike AS (
    PARTITION BY user_id, transaction_date, merchant_name, category, amount, transaction_type, is_stress_period, channel
)
QUALIFY copies > 1 AND transaction_id = min(transaction_id) OVER alike
