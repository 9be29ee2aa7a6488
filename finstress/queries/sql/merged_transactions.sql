SELECT * EXCLUDE (message_id, posted_at)
FROM (SELECT * FROM raw_transactions UNION ALL BY NAME SELECT * FROM transaction_feed WHERE transaction_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY posted_at DESC NULLS LAST, message_id DESC) = 1
