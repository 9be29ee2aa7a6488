-- How a daily run on these sources ends, and what the warehouse holds afterwards.
WITH run AS (
    SELECT coalesce(any_value(step) FILTER (status = 'failed'), 'ok') AS status FROM ${daily_report}
)
SELECT status,
       (SELECT count(*) FROM raw_transactions) AS transaction_rows,
       (SELECT count(*) FROM raw_users) AS user_rows,
       0::BIGINT AS quarantined_messages,
       marts.* EXCLUDE (kpi_summary_rows)
FROM run LEFT JOIN ${refresh_summary} AS marts ON status <> 'validate'
