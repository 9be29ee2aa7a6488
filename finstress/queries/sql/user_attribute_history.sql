WITH versions AS (
    SELECT DISTINCT ON (user_id, posted_at) user_id, cohort, state, avg_monthly_income, posted_at
    FROM (SELECT * FROM raw_users UNION ALL BY NAME SELECT * FROM user_feed WHERE user_id IS NOT NULL)
    ORDER BY user_id, posted_at, message_id DESC
), changes AS (
    SELECT * FROM versions
    WINDOW history AS (PARTITION BY user_id ORDER BY posted_at NULLS FIRST)
    QUALIFY lag({'c': cohort, 's': state, 'i': avg_monthly_income}) OVER history
            IS DISTINCT FROM {'c': cohort, 's': state, 'i': avg_monthly_income}
)
SELECT user_id, (row_number() OVER history)::INTEGER AS version_number, cohort, state, avg_monthly_income,
       posted_at AS valid_from, lead(posted_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY user_id ORDER BY posted_at NULLS FIRST)
