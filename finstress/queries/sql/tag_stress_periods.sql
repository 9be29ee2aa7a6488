SELECT transaction_id, user_id, transaction_date,
       EXISTS (SELECT 1 FROM stress_periods AS p
               WHERE p.user_id = t.user_id AND t.transaction_date BETWEEN p.start_date AND p.end_date) AS in_period
FROM raw_transactions AS t
