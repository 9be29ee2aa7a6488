SELECT * FROM ${user_risk_profile} WHERE (SELECT bool_and(passed) FROM ${source_volume_gate})
