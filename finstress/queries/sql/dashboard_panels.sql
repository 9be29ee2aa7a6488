WITH components AS ${cohort_components}, trend AS ${cohort_trend},
chosen AS (SELECT min(cohort) AS cohort FROM components),
numbers AS (
    SELECT 'kpi' AS panel, *
    FROM (SELECT COLUMNS(*)::DOUBLE FROM ${kpi_summary})
    UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(*)))
    UNION ALL BY NAME
    SELECT 'timeline' AS panel, *
    FROM ${platform_timeline} UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(* EXCLUDE (txn_month))))
    UNION ALL BY NAME
    SELECT 'trend' AS panel, cohort, txn_month, 'avg_stress' AS measure, avg_stress AS measure_value FROM trend
    UNION ALL BY NAME
    SELECT 'latest' AS panel, cohort, txn_month, measure, measure_value
    FROM ${cohort_latest} UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (pct_at_risk, pct_using_payday_loans))
    UNION ALL BY NAME
    SELECT 'signals' AS panel, *
    FROM components UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(* EXCLUDE (cohort))))
    UNION ALL BY NAME
    SELECT 'candidates' AS panel, *
    FROM ${intervention_candidates}
    UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(* EXCLUDE (user_id, cohort, state, band))))
    UNION ALL BY NAME
    SELECT 'persistence' AS panel, *
    FROM ${cohort_persistence} UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (stress_persistence_rate))
    UNION ALL BY NAME
    SELECT 'cohorts' AS panel, cohort FROM ${distinct_cohorts}
), ordered AS (
    SELECT panel, cohort, txn_month, user_id, state, band, measure, measure_value FROM numbers
)
SELECT * FROM ordered WHERE panel <> 'signals' OR measure NOT IN ('spend_pressure', 'income_shock')
UNION ALL
SELECT * REPLACE (if(panel = 'trend', 'chosen_trend', 'radar') AS panel)
FROM ordered SEMI JOIN chosen USING (cohort)
WHERE ordered.panel IN ('trend', 'signals')
