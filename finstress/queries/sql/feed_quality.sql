SELECT posted_at::DATE AS posted_date,
       count(*) AS deliveries,
       count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (transaction_id IS NULL) AS missing_key,
       count(DISTINCT message_id) FILTER (raw_users.user_id IS NULL) AS unknown_user,
       count(DISTINCT message_id) FILTER (transaction_type NOT IN ('debit', 'credit')) AS unknown_type,
       count(DISTINCT message_id) FILTER (transaction_date IS NULL) AS undated,
       count(DISTINCT message_id) FILTER (transaction_date < date_trunc('month', posted_at)) AS past_month
FROM transaction_feed LEFT JOIN raw_users USING (user_id)
GROUP BY 1
