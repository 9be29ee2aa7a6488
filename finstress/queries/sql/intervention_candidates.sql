SELECT row_number() OVER (ORDER BY priority DESC NULLS LAST, user_id) AS priority_rank, *
FROM ${intervention_view}
WHERE band IN ('CRITICAL', 'HIGH')
QUALIFY priority_rank <= 20
ORDER BY priority_rank
