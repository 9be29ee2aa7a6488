SELECT f[1] AS transaction_id, f[2] AS user_id, try_cast(f[3] AS DATE) AS transaction_date, f[4] AS merchant_name,
       f[5] AS category, try_cast(f[6] AS DOUBLE) AS amount, f[7] AS transaction_type,
       lower(f[8]) = 'true' AS is_stress_period, f[9] AS channel
FROM ${judged_lines}
WHERE table_name = 'transaction_csv_lines' AND reason IS NULL
