-- A spell starts on a day whose eve is uncovered; every period belongs to the last such start.
WITH periods AS (SELECT DISTINCT * FROM stress_periods WHERE user_id IS NOT NULL AND start_date <= end_date),
starts AS (
    SELECT DISTINCT p.user_id, p.start_date
    FROM periods AS p
    ANTI JOIN periods AS q ON q.user_id = p.user_id AND p.start_date - 1 BETWEEN q.start_date AND q.end_date
)
SELECT starts.user_id, starts.start_date, max(end_date) AS end_date,
       (max(end_date) - starts.start_date + 1)::INTEGER AS days_covered, count(*) AS periods_merged
FROM periods ASOF JOIN starts ON periods.user_id = starts.user_id AND periods.start_date >= starts.start_date
GROUP BY 1, 2
