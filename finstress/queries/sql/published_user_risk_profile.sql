SELECT * EXCLUDE (rolling_3m_avg_stress, score_spend_pressure, score_income_irregular, score_high_risk_exposure,
                  score_income_shock, score_payday_dependency)
FROM ${user_risk_profile}
