SELECT 'kpi_summary' AS dataset, count(*) AS row_count FROM ${kpi_summary}
UNION ALL
SELECT 'cohort_health', count(*) FROM ${cohort_health}
UNION ALL
SELECT 'rank_by_priority', count(*) FROM ${rank_by_priority}
UNION ALL
SELECT 'platform_timeline', count(*) FROM ${platform_timeline}
UNION ALL
SELECT 'cohort_trend', count(*) FROM ${cohort_trend}
UNION ALL
SELECT 'cohort_components', count(*) FROM ${cohort_components}
