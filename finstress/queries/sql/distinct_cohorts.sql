SELECT DISTINCT cohort FROM ${user_risk_profile}
