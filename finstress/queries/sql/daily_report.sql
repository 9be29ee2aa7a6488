WITH sizes AS (
    SELECT (SELECT count(*) FROM ${cohort_health}) AS cells, (SELECT count(*) FROM ${user_risk_profile}) AS profiles
), items AS (
    SELECT 1 AS place, 'validate' AS step, table_name AS item, observed, passed FROM ${source_volume_gate}
    UNION ALL
    SELECT 2, 'store', unnest(['cohort_health', 'user_risk_profile', 'kpi_summary']), unnest([cells, profiles, 1]), true
    FROM sizes
    UNION ALL
    SELECT 3, 'check', check_name, observed, passed FROM ${output_quality_checks}
    UNION ALL
    SELECT 4, 'export', unnest(['kpi_summary', 'cohort_health', 'user_risk']),
           unnest([1, cells, least(profiles, 500)]), true
    FROM sizes
), judged AS (
    SELECT *, place > min(if(passed, 4, place)) OVER () AS skipped FROM items
)
SELECT step, item, if(skipped, NULL, observed) AS observed, if(skipped, 'skipped', if(passed, 'ok', 'failed')) AS status
FROM judged
