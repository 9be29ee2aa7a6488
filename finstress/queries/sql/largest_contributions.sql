WITH newest AS (
    SELECT DISTINCT ON (user_id) * FROM ${scored_points} ORDER BY user_id, txn_month DESC NULLS LAST
), contributions AS (
    SELECT *, round(100 * weight * parts[place] / whole) / 1e4 AS contribution
    FROM (SELECT *, unnest(range(1, 8)) AS place FROM newest WHERE points >= 5000) JOIN ${components} USING (place)
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY contribution DESC, place))::INTEGER AS driver_rank,
       txn_month AS latest_month, behavioral_stress_score AS current_stress_score, component, contribution
FROM contributions
WHERE contribution > 0
QUALIFY driver_rank <= 3
