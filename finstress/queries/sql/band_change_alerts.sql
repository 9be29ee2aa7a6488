WITH sides AS (
    SELECT user_id, was.current_stress_band AS old_band, now.current_stress_band AS new_band,
           was.current_stress_score AS old_score, now.current_stress_score AS new_score, now.intervention_priority,
           coalesce(list_position(['HIGH', 'CRITICAL'], old_band), 0) AS old_level,
           coalesce(list_position(['HIGH', 'CRITICAL'], new_band), 0) AS new_level
    FROM ${user_risk_profile} AS was FULL JOIN ${merged_user_risk_profile} AS now USING (user_id)
)
SELECT user_id,
       CASE WHEN old_level = 0 THEN 'entered' WHEN new_level = 0 THEN 'cleared' ELSE 'escalated' END AS alert_type,
       old_band, new_band, old_score, new_score, intervention_priority
FROM sides
WHERE new_level > old_level OR (new_level = 0 AND old_level > 0)
