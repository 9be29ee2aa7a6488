WITH messages AS (
    SELECT 'transaction_feed' AS table_name, 'transaction_id' AS key_name, 'transaction_type' AS value_name,
           message_id, posted_at::DATE AS posted_date, transaction_id AS id,
           if(transaction_type NOT IN ('debit', 'credit'), transaction_type, NULL) AS stray
    FROM transaction_feed
    UNION
    SELECT 'user_feed', 'user_id', 'cohort', message_id, posted_at::DATE, user_id,
           if(cohort NOT IN ${accepted_cohorts}, cohort, NULL)
    FROM user_feed
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, posted_date, id) AS copies FROM messages
), days AS (
    SELECT table_name, posted_date, [key_name, key_name, value_name] AS tested,
           [count(DISTINCT if(copies > 1, id, NULL)), count(*) - count(id), count(DISTINCT stray)] AS faults
    FROM counted
    GROUP BY table_name, posted_date, key_name, value_name
)
SELECT table_name, posted_date,
       unnest(['unique', 'not_null', 'accepted_values']) AS check_name,
       unnest(tested) AS column_name,
       unnest(faults) AS observed,
       unnest(faults) = 0 AS passed
FROM days
