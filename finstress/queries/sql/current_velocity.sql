SELECT user_id, transaction_id, transaction_date, count(*) OVER (PARTITION BY user_id) AS txn_count,
       COLUMNS('^rolling_'), spend_acceleration_7d
FROM ${spend_velocity}
WHERE transaction_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY transaction_date DESC, transaction_id DESC) = 1
