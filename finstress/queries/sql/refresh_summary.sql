SELECT (SELECT count(*) FROM ${cohort_health}) AS cohort_health_rows,
       (SELECT count(*) FROM ${user_risk_profile}) AS user_risk_profile_rows,
       1::BIGINT AS kpi_summary_rows,
       *
FROM ${kpi_summary}
