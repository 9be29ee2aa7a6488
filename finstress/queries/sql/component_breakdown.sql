SELECT *, component NOT IN ('spend_pressure', 'income_shock') AS in_stacked_chart
FROM (UNPIVOT ${cohort_components} ON COLUMNS(* EXCLUDE (cohort)) INTO NAME component VALUE component_value)
