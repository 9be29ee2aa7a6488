SELECT cohort, avg(stress_persistence_rate) AS stress_persistence_rate
FROM ${user_risk_profile}
WHERE cohort IS NOT NULL
GROUP BY cohort
