-- The inner rounding removes floating-point noise, which would otherwise decide a half.
SELECT cohort, round(round(1e3 * favg(COLUMNS('^score_(.*)')), 9)) / 1e3 + 0 AS "\1"
FROM ${stress_scores}
GROUP BY cohort
ORDER BY cohort NULLS LAST
