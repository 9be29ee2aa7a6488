SELECT filter_id,
       row_number() OVER (PARTITION BY filter_id ORDER BY priority DESC NULLS LAST, user_id) AS priority_rank,
       count(*) OVER (PARTITION BY filter_id) AS segment_users,
       listed.*
FROM segment_filters
JOIN ${intervention_view} AS listed
  ON list_contains(coalesce(bands, ['CRITICAL', 'HIGH']), band)
 AND (cohorts IS NULL OR len([1 FOR entry IN cohorts IF entry IS NOT DISTINCT FROM cohort]) > 0)
QUALIFY priority_rank <= coalesce(top_n, 20)
