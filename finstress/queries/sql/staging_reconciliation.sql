SELECT date_trunc('month', transaction_date)::DATE AS txn_month,
       CASE WHEN user_id IS NULL THEN 'no_user_id'
            WHEN user_id NOT IN (SELECT user_id FROM raw_users) THEN 'unknown_user'
            WHEN transaction_type IS NULL OR transaction_type NOT IN ('debit', 'credit') THEN 'unknown_type'
            WHEN amount IS NULL OR NOT isfinite(amount) THEN 'no_amount'
            WHEN transaction_type = 'credit' THEN 'income'
            ELSE 'spend' END AS outcome,
       count(*) AS txn_count,
       sum(round(if(isfinite(amount), amount, NULL) * 100)::BIGNUM) / 100 AS total_amount
FROM raw_transactions
GROUP BY 1, 2
