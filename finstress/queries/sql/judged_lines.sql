-- Every data line of both deliveries with its fields, and the reason if it is rejected.
WITH lines AS (
    SELECT 'transaction_csv_lines' AS table_name, *,
           [3] AS dates, [6] AS doubles, []::INTEGER[] AS integers, [8] AS flags
    FROM transaction_csv_lines
    WHERE line_text <>
        'transaction_id,user_id,transaction_date,merchant_name,category,amount,transaction_type,'
        || 'is_stress_period,channel'
    UNION ALL
    SELECT 'user_csv_lines', *, [9], [5, 6, 7, 8], [4], []
    FROM user_csv_lines
    WHERE line_text <>
        'user_id,cohort,state,age,avg_monthly_income,income_stability,stress_score_base,high_risk_cat_prob,created_at'
), pieces AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw
    FROM lines
    WHERE line_text <> ''
), split AS (
    SELECT *, [nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f FROM pieces
), checked AS (
    SELECT *,
           CASE WHEN len(raw) <> 9 OR array_to_string(raw, ',') <> line_text THEN 'malformed'
                WHEN list_contains(
                    [regexp_full_match(x, '\d{4}-\d\d-\d\d') AND coalesce(year(try_cast(x AS DATE)), 0) > 0
                     FOR x IN list_select(f, dates) IF x IS NOT NULL]
                    || [regexp_full_match(x, '-?\d+(\.\d+)?') FOR x IN list_select(f, doubles)]
                    || [regexp_full_match(x, '-?\d+') AND try_cast(x AS INTEGER) IS NOT NULL
                        FOR x IN list_select(f, integers) IF x IS NOT NULL]
                    || [lower(x) IN ('true', 'false') FOR x IN list_select(f, flags)],
                    false) THEN 'bad_value'
                WHEN f[1] IS NULL THEN 'missing_key' END AS fault
    FROM split
), keyed AS (
    SELECT *, if(fault IS NULL, nullif(min(line_id) OVER (PARTITION BY table_name, fault, f[1]), line_id), NULL)
                  AS kept_line_id
    FROM checked
)
SELECT table_name, line_id, file_name, if(kept_line_id IS NULL, fault, 'duplicate_key') AS reason,
       kept_line_id, line_text, f
FROM keyed
