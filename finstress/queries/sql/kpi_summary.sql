SELECT count(DISTINCT user_id) AS total_users,
       count(points) AS total_user_months,
       round(sum(points) / total_user_months) / 1e4 + 0 AS platform_avg_stress,
       count(if(points >= 7000, 1, NULL)) AS critical_alerts,
       count(if(points BETWEEN 5000 AND 6999, 1, NULL)) AS high_alerts,
       round(1e4 * (critical_alerts + high_alerts) / nullif(total_user_months, 0)) / 100 AS platform_pct_at_risk,
       round(sum(round(spend_to_income_ratio * 1e4)) / count(spend_to_income_ratio)) / 1e4 + 0 AS avg_spend_to_income,
       round(sum(round(income_cv * 1e4)) / count(income_cv)) / 1e4 + 0 AS avg_income_instability,
       sum(payday_loan_count)::BIGINT AS total_payday_loan_events
FROM ${scored_points}
