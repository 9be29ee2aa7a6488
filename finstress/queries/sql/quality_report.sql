SELECT * FROM ${source_volume_gate}
UNION ALL
SELECT * EXCLUDE (column_name) FROM ${source_tests}
UNION ALL
SELECT * FROM ${output_quality_checks}
