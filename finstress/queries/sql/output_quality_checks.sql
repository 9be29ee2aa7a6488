WITH current_scores AS (SELECT current_stress_score AS score FROM ${user_risk_profile})
SELECT 'score_present' AS check_name, 'user_risk_profile' AS table_name,
       count(*) - count(score) AS observed, observed = 0 AS passed
FROM current_scores
UNION ALL
SELECT 'score_range', 'user_risk_profile', count(*), count(*) = 0 FROM current_scores WHERE score < 0 OR score > 1
UNION ALL
SELECT 'cohort_coverage', 'cohort_health', count(DISTINCT cohort), count(DISTINCT cohort) >= 6 FROM ${cohort_health}
