WITH merchants AS (
    SELECT category, lower(trim(merchant_name, ' ')) AS merchant, coalesce(sum(cents), 0) / 100 AS spend,
           count(*) AS txn_count, count(DISTINCT user_id) AS user_count
    FROM ${staged_cents} JOIN ${stress_scores} USING (user_id, txn_month)
    WHERE transaction_type = 'debit' AND is_high_risk = 1 AND stress_band IN ('CRITICAL', 'HIGH') AND merchant <> ''
    GROUP BY 1, 2
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY spend DESC, merchant))::INTEGER AS merchant_rank,
       merchant, spend, txn_count, user_count
FROM merchants
QUALIFY merchant_rank <= 20
