SELECT * REPLACE (nullif(user_id, '') AS user_id, nullif(cohort, '') AS cohort, nullif(state, '') AS state)
FROM raw_users
