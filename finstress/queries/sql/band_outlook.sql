WITH RECURSIVE
grid AS (SELECT cohort, unnest(['CRITICAL', 'HIGH', 'MODERATE', 'LOW']) AS band, list(current_stress_band) AS bands
         FROM ${user_risk_profile} GROUP BY cohort),
seen AS (SELECT cohort, from_band, map(list(to_band), list(probability)) AS chances
         FROM ${band_transitions} GROUP BY ALL),
moves AS (
    SELECT cohort, band, target, if(chances IS NULL, (band = target)::DOUBLE, coalesce(chances[target], 0)) AS chance
    FROM (SELECT grid.cohort, band, chances, unnest(['CRITICAL', 'HIGH', 'MODERATE', 'LOW']) AS target
          FROM grid LEFT JOIN seen ON seen.cohort IS NOT DISTINCT FROM grid.cohort AND from_band = band)
),
outlook (cohort, months_ahead, stress_band, expected_share) AS (
    SELECT cohort, 0, band, len([1 FOR held IN bands IF held = band]) / len(bands) FROM grid
    UNION ALL
    SELECT outlook.cohort, months_ahead + 1, target, sum(expected_share * chance)
    FROM outlook JOIN moves ON moves.cohort IS NOT DISTINCT FROM outlook.cohort AND band = stress_band
    WHERE months_ahead < 12
    GROUP BY 1, 2, 3
)
SELECT * FROM outlook
