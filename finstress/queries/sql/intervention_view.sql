SELECT user_id, cohort, state,
       current_stress_score AS stress,
       current_stress_band AS band,
       intervention_priority AS priority,
       spend_to_income_ratio AS spend_inc,
       total_payday_loans AS payday,
       stress_persistence_rate AS persistence
FROM ${user_risk_profile}
