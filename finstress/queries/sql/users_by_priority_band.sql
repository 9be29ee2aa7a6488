SELECT cohort,
       ['LOW', 'MODERATE', 'HIGH', 'CRITICAL']
           [1 + len([1 FOR edge IN [0.3, 0.5, 0.7] IF intervention_priority >= edge])]
           AS priority_band,
       count(*) AS user_count,
       count(if(current_stress_band IN ('CRITICAL', 'HIGH'), 1, NULL)) AS at_risk_users,
       round(1e4 * at_risk_users / user_count) / 1e4 AS at_risk_share,
       round(1e4 * sum(total_payday_loans) / nullif(sum(active_months), 0)) / 1e4 AS loans_per_month
FROM ${user_risk_profile}
GROUP BY 1, 2
