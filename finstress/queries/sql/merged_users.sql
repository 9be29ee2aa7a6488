SELECT * EXCLUDE (message_id, posted_at)
FROM (SELECT * FROM raw_users UNION ALL BY NAME SELECT * FROM user_feed WHERE user_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY posted_at DESC NULLS LAST, message_id DESC) = 1
