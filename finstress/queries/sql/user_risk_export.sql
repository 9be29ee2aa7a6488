SELECT priority_rank AS export_position, * EXCLUDE (priority_rank) FROM ${top_risk_users} ORDER BY export_position
