SELECT DISTINCT ON (user_id) * FROM ${stress_scores} ORDER BY user_id, txn_month DESC NULLS LAST
