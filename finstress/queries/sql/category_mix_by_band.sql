SELECT stress_band, category, channel, count(*) AS txn_count, count(DISTINCT user_id) AS user_count,
       sum(cents) / 100 AS spend,
       sum(cents) / nullif(sum(sum(cents)) OVER (PARTITION BY stress_band), 0) AS spend_share
FROM ${staged_cents} JOIN ${stress_scores} USING (user_id, txn_month)
WHERE transaction_type = 'debit'
GROUP BY 1, 2, 3
