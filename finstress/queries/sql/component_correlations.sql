WITH pairs AS (
    SELECT a.component AS component_a, b.component AS component_b, a.place AS i, b.place AS j
    FROM ${components} AS a JOIN ${components} AS b ON a.place < b.place
), observed AS (
    SELECT parts, whole, unnest(range(1, 8)) AS i FROM ${component_fractions}
), paired AS (
    SELECT component_a, component_b, parts[i] / whole AS x, parts[j] / whole AS y
    FROM pairs LEFT JOIN observed USING (i)
)
SELECT component_a, component_b, count(x) AS user_months,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM paired
GROUP BY 1, 2
