-- Each distinct message is staged as if it were a transaction whose id is the message number.
WITH messages AS (SELECT DISTINCT * FROM transaction_feed WHERE transaction_id IS NOT NULL),
     raw_transactions AS (SELECT * REPLACE (message_id AS transaction_id) FROM messages)
SELECT messages.message_id, messages.transaction_id, staged.* EXCLUDE (transaction_id)
FROM ${stage_transactions} AS staged JOIN messages ON staged.transaction_id = messages.message_id
