SELECT cohort, category,
       count(*) FILTER (in_period) AS inside_count,
       count(*) FILTER (NOT in_period) AS outside_count,
       avg(cents) FILTER (in_period) / 100 AS inside_avg,
       avg(cents) FILTER (NOT in_period) / 100 AS outside_avg,
       inside_avg / nullif(outside_avg, 0) AS lift
FROM ${staged_cents} JOIN ${tag_stress_periods} USING (transaction_id, transaction_date)
WHERE transaction_type = 'debit' AND cents IS NOT NULL
GROUP BY 1, 2
