SELECT *, observed = 0 AS passed
FROM (VALUES
    ('unique', 'raw_transactions', 'transaction_id',
     (SELECT count(transaction_id) FROM (SELECT transaction_id FROM raw_transactions GROUP BY 1 HAVING count(*) > 1))),
    ('not_null', 'raw_transactions', 'transaction_id', (SELECT count(*) - count(transaction_id) FROM raw_transactions)),
    ('accepted_values', 'raw_transactions', 'transaction_type',
     (SELECT count(DISTINCT transaction_type) FROM raw_transactions WHERE transaction_type NOT IN ('debit', 'credit'))),
    ('unique', 'raw_users', 'user_id',
     (SELECT count(user_id) FROM (SELECT user_id FROM raw_users GROUP BY 1 HAVING count(*) > 1))),
    ('not_null', 'raw_users', 'user_id', (SELECT count(*) - count(user_id) FROM raw_users)),
    ('accepted_values', 'raw_users', 'cohort',
     (SELECT count(DISTINCT cohort) FROM raw_users WHERE cohort NOT IN ${accepted_cohorts}))
) AS tests (check_name, table_name, column_name, observed)
