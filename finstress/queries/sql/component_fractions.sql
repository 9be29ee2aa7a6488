-- The seven components as whole numbers, "parts", over one denominator per row, "whole".
WITH scaled AS (
    SELECT *, coalesce(nullif(abs(round(monthly_spend * 100)), 0), 1) AS spend, least(spend, pow(2, 80)) AS unit
    FROM ${income_signals}
)
SELECT * EXCLUDE (spend, unit),
       60000 * unit AS whole,
       [least(60000 * unit, coalesce(part, 0)) FOR part IN [
           unit * round(if(spend_to_income_ratio > 2, 2, spend_to_income_ratio) * 40000),
           unit * round(income_cv * 120000),
           300000 * (unit / spend * round(high_risk_spend * 100)) * sign(monthly_spend),
           unit * (48000 * income_drop_flag + 12000 * consecutive_low_income),
           unit * 30000 * payday_loan_count,
           unit * round(atm_cash_ratio * 240000),
           unit * round(weekend_spend_share * 150000)
       ]] AS parts
FROM scaled
