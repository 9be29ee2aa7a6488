WITH weightings AS (
    SELECT weight_set_id,
           [spend_pressure, income_irregular, high_risk_exposure, income_shock, payday_dependency, atm_dependency,
            impulse_spend] AS weights
    FROM score_weights
), trials AS (
    SELECT weighting.weight_set_id, stress_band, points,
           round(100 * coalesce(list_sum([parts[i] * weighting.weights[i] FOR i IN range(1, 8)]), 0) / whole) AS trial
    FROM (SELECT *, unnest((SELECT list(weightings) FROM weightings)) AS weighting FROM ${scored_points})
)
SELECT weight_set_id, stress_band,
       ['LOW', 'MODERATE', 'HIGH', 'CRITICAL'][1 + len([1 FOR edge IN [3000, 5000, 7000] IF trial >= edge])]
           AS trial_band,
       count(*) AS user_months, avg(trial - points) / 1e4 AS avg_score_change
FROM trials
GROUP BY 1, 2, 3
