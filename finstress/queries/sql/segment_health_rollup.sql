WITH aged AS (
    SELECT profile.*, CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_decade
    FROM ${user_risk_profile} AS profile JOIN raw_users USING (user_id)
)
SELECT grouping(cohort, state, age_decade)::INTEGER AS rolled_up, cohort, state, age_decade,
       count(*) AS user_count,
       count(if(current_stress_band IN ('CRITICAL', 'HIGH'), 1, NULL)) AS at_risk_users,
       avg(current_stress_score) AS avg_current_stress,
       avg(intervention_priority) AS avg_priority
FROM aged
GROUP BY CUBE (cohort, state, age_decade)
HAVING count(*) > 0
