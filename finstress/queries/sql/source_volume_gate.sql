SELECT 'min_rows' AS check_name, 'raw_transactions' AS table_name, count(*) AS observed, observed >= 1000 AS passed
FROM raw_transactions
UNION ALL
SELECT 'min_rows', 'raw_users', count(*), count(*) >= 100 FROM raw_users
