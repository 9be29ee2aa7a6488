-- The size of each model in the layers that store no rows.
SELECT 'staging' AS layer, 'stage_transactions' AS model, 18 AS column_count, count(*) AS row_count,
       max(txn_month) AS newest_month, NULL::BIGINT AS at_risk
FROM ${stage_transactions}
UNION ALL
SELECT 'intermediate', 'income_signals', 20, count(*), max(txn_month), NULL FROM ${income_signals}
UNION ALL
SELECT 'intermediate', 'stress_scores', 31, count(*), max(txn_month), count(*) FILTER (behavioral_stress_score >= 0.5)
FROM ${stress_scores}
