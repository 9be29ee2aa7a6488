-- Stress scores with their working columns; "points" is the score in ten-thousandths.
WITH weighted AS (
    SELECT *, round(100 * list_sum([parts[i] * [25, 20, 15, 20, 10, 5, 5][i] FOR i IN range(1, 8)]) / whole)::BIGINT
                  AS points
    FROM ${component_fractions}
)
SELECT *,
       parts[1] / whole AS score_spend_pressure,
       parts[2] / whole AS score_income_irregular,
       parts[3] / whole AS score_high_risk_exposure,
       parts[4] / whole AS score_income_shock,
       parts[5] / whole AS score_payday_dependency,
       parts[6] / whole AS score_atm_dependency,
       parts[7] / whole AS score_impulse_spend,
       points / 1e4 AS behavioral_stress_score,
       ['LOW', 'MODERATE', 'HIGH', 'CRITICAL'][1 + len([1 FOR edge IN [3000, 5000, 7000] IF points >= edge])]
           AS stress_band,
       (points - lag(points) OVER history) / 1e4 AS stress_score_delta,
       round(sum(points) OVER recent / count(*) OVER recent) / 1e4 + 0 AS rolling_3m_avg_stress
FROM weighted
WINDOW history AS (PARTITION BY user_id ORDER BY txn_month NULLS LAST), recent AS (history ROWS 2 PRECEDING)
