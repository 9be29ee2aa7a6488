WITH scores AS ${stress_scores}
SELECT earlier.cohort, earlier.stress_band AS from_band, later.stress_band AS to_band, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.cohort, earlier.stress_band) AS probability
FROM scores AS earlier
JOIN scores AS later ON later.user_id = earlier.user_id AND later.txn_month = earlier.txn_month + INTERVAL 1 MONTH
GROUP BY 1, 2, 3
