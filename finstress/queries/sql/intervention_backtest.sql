WITH history AS ${profile_history},
months AS (
    SELECT txn_month AS list_month, row_number() OVER (ORDER BY txn_month) AS month_number FROM history GROUP BY txn_month
), standings AS (
    SELECT DISTINCT ON (list_month, user_id) list_month, month_number, user_id, txn_month, intervention_priority
    FROM months JOIN history ON txn_month <= list_month
    ORDER BY list_month, user_id, txn_month DESC
), stressed AS (
    SELECT DISTINCT user_id, (date_trunc('month', transaction_date) - INTERVAL 1 MONTH)::DATE AS list_month,
           true AS stressed_next
    FROM raw_transactions WHERE is_stress_period
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY list_month ORDER BY intervention_priority DESC, user_id) <= 500 AS listed
    FROM standings LEFT JOIN stressed USING (user_id, list_month)
), compared AS (
    SELECT *, lag(listed, 1, false) OVER (PARTITION BY user_id ORDER BY month_number) AS listed_before FROM ranked
)
SELECT list_month, count(*) AS known_users,
       count(*) FILTER (listed) AS listed_users,
       count(*) FILTER (listed AND NOT listed_before) AS newly_listed,
       count(*) FILTER (listed AND txn_month < list_month) AS listed_dormant,
       min(intervention_priority) FILTER (listed) AS cutoff_priority,
       count(stressed_next) AS known_stressed_next,
       count(stressed_next) FILTER (listed) AS listed_stressed_next,
       (listed_stressed_next / listed_users) / (nullif(known_stressed_next, 0) / known_users) AS lift
FROM compared
GROUP BY list_month
