SELECT * FROM ${user_risk_profile} WHERE current_stress_band IN ('CRITICAL', 'HIGH')
