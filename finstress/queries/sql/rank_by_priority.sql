SELECT row_number() OVER (ORDER BY intervention_priority DESC NULLS LAST, user_id) AS priority_rank, *
FROM ${user_risk_profile}
ORDER BY priority_rank
