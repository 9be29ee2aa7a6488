SELECT cohort, datediff('month', date_trunc('month', start_date), txn_month)::INTEGER AS month_offset,
       count(*) AS observations, avg(behavioral_stress_score) AS avg_stress,
       avg((stress_band IN ('CRITICAL', 'HIGH'))::INTEGER) AS at_risk_share
FROM ${merge_stress_periods} JOIN ${stress_scores} USING (user_id)
WHERE month_offset BETWEEN -3 AND 3
GROUP BY 1, 2
