WITH cells AS (
    SELECT cohort, txn_month,
           count(*) AS n,
           sum(points) AS total,
           sum(points::HUGEINT * points) AS squares,
           list(points ORDER BY points) AS sorted,
           histogram(stress_band) AS bands,
           sum(round(spend_to_income_ratio * 1e4)) / count(spend_to_income_ratio) AS ratio,
           sum(round(income_cv * 1e4)) / count(income_cv) AS cv,
           sum(least(payday_loan_count, 1)) AS borrowers
    FROM ${scored_points}
    GROUP BY ALL
), framed AS (
    SELECT *, list(total) OVER recent AS totals, list(n) OVER recent AS sizes,
           (product(n) OVER recent)::HUGEINT AS common
    FROM cells
    WINDOW recent AS (PARTITION BY cohort ORDER BY txn_month NULLS LAST ROWS 2 PRECEDING)
), quantiles AS (
    SELECT *,
           [round((sorted[t // 10 + 1] * (10 - t % 10) + coalesce(sorted[t // 10 + 2], 0) * (t % 10)) / 10) / 1e4 + 0
            FOR t IN [5 * (n - 1), 9 * (n - 1)]] AS percentiles
    FROM framed
)
SELECT cohort, txn_month,
       n AS active_users,
       round(total / n) / 1e4 + 0 AS avg_stress_score,
       round(sqrt((n * squares - total * total) / nullif(n * (n - 1), 0))) / 1e4 AS stress_score_stddev,
       percentiles[1] AS stress_p50,
       percentiles[2] AS stress_p90,
       coalesce(bands['CRITICAL'], 0)::BIGINT AS critical_count,
       coalesce(bands['HIGH'], 0)::BIGINT AS high_count,
       coalesce(bands['MODERATE'], 0)::BIGINT AS moderate_count,
       coalesce(bands['LOW'], 0)::BIGINT AS low_count,
       round(1e4 * (critical_count + high_count) / n) / 100 AS pct_at_risk,
       round(ratio) / 1e4 + 0 AS avg_spend_to_income,
       round(cv) / 1e4 + 0 AS avg_income_cv,
       round(1e4 * borrowers / n) / 100 AS pct_using_payday_loans,
       round(list_sum([totals[i] * (common // sizes[i]) FOR i IN range(1, 4)]) / (common * len(sizes))) / 1e4 + 0
           AS rolling_3m_avg_stress
FROM quantiles
