WITH activity AS (
    SELECT user_id, count(*) AS n, max(txn_month) AS last_month FROM ${stage_transactions} GROUP BY user_id
)
SELECT user_id, cohort,
       CASE WHEN n IS NULL THEN 'no_transactions' WHEN last_month IS NULL THEN 'undated_only' ELSE 'stale' END
           AS status,
       last_month,
       datediff('month', last_month, max(last_month) OVER ())::INTEGER AS months_behind
FROM raw_users LEFT JOIN activity USING (user_id)
QUALIFY months_behind IS DISTINCT FROM 0
