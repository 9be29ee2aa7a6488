-- One division of whole numbers is correctly rounded, so a quotient that is a half stays one. Deviations come from
-- the gaps between months, in units of a power of two that keeps their squares within a double.
WITH framed AS (
    SELECT *, list(income) OVER frame AS incomes, list(spend) OVER frame AS spends, sum(income) OVER frame AS total
    FROM ${monthly_cents}
    WINDOW frame AS (PARTITION BY user_id ORDER BY txn_month NULLS LAST ROWS 2 PRECEDING)
), gapped AS (
    SELECT *,
           [[coalesce(gap::DOUBLE, 0) FOR gap IN [x[1] - x[2], x[1] - x[3], x[2] - x[3]]] FOR x IN [incomes, spends]]
               AS gaps
    FROM framed
), scaled AS (
    SELECT *, [if(list_max([abs(gap) FOR gap IN x]) > 1e100, pow(2, 600), 1) FOR x IN gaps] AS units FROM gapped
), summed AS (
    SELECT *,
           list_count(incomes) AS n,
           list_count(spends) AS m,
           [list_sum([pow(gap / units[i], 2) FOR gap IN gaps[i]]) FOR i IN [1, 2]] AS squares,
           coalesce(10 * n * income::DOUBLE < 7 * total::DOUBLE, false)::INTEGER AS dropped
    FROM scaled
)
SELECT * EXCLUDE (income, spend, incomes, spends, total, gaps, units, n, m, squares, dropped),
       units[1] * sqrt(squares[1] / nullif(n * (n - 1), 0)) / 100 AS income_stddev_3m,
       total / (100 * n) AS income_avg_3m,
       units[2] * sqrt(squares[2] / nullif(m * (m - 1), 0)) / 100 AS spend_stddev_3m,
       (income - incomes[-2]) / 100 AS income_mom_delta,
       (spend - spends[-2]) / 100 AS spend_mom_delta,
       incomes[-3] / 100 AS income_2m_ago,
       round(1e4 * spend / nullif(income, 0)) / 1e4 + 0 AS spend_to_income_ratio,
       round(1e4 * sqrt(squares[1] * n / nullif(n - 1, 0)) / (nullif(total, 0) / units[1])) / 1e4 + 0 AS income_cv,
       dropped AS income_drop_flag,
       dropped * lag(dropped, 1, 0) OVER (PARTITION BY user_id ORDER BY txn_month NULLS LAST) AS consecutive_low_income,
       round(1e4 * round(weekend_spend * 100) / nullif(spend, 0)) / 1e4 + 0 AS weekend_spend_share,
       round(1e4 * round(atm_spend * 100) / nullif(spend, 0)) / 1e4 + 0 AS atm_cash_ratio
FROM summed
