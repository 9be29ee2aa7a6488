WITH quarantined AS (
    SELECT DISTINCT message_id FROM transaction_feed WHERE transaction_id IS NULL
    UNION ALL
    SELECT DISTINCT message_id FROM user_feed WHERE user_id IS NULL
)
SELECT 1 AS run_number, * FROM ${day_summary}
UNION ALL
SELECT 2, * REPLACE ((SELECT count(*) FROM quarantined) AS quarantined_messages)
FROM (WITH raw_transactions AS ${merged_transactions}, raw_users AS ${merged_users} SELECT * FROM ${day_summary})
