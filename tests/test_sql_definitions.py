"""Test that exact queries match their SQL definitions on a mix of typical and edge-case rows."""

import pytest

from finstress.queries import dashboard, feeds, jobs, models, quality, streams, studies
from tests.support import assert_same_rows, run_duckdb_query

QUERIES_WITH_MATCHING_SQL_NAMES = [
    models.stage_transactions,
    models.spend_velocity,
    models.spend_velocity_days,
    models.monthly_cashflow,
    models.income_signals,
    models.stress_scores,
    models.latest_user_month,
    models.cohort_health,
    models.user_risk_profile,
    models.kpi_summary,
    dashboard.component_breakdown,
    dashboard.cohort_latest,
    dashboard.cohort_persistence,
    dashboard.distinct_cohorts,
    dashboard.segment_health_rollup,
    dashboard.segment_filter,
    dashboard.segment_candidates,
    quality.source_volume_gate,
    quality.source_tests,
    quality.feed_tests,
    quality.output_quality_checks,
    quality.quality_report,
    quality.staging_reconciliation,
    quality.double_charges,
    quality.unscored_users,
    jobs.load_rejects,
    jobs.dashboard_panels,
    feeds.user_attribute_history,
    feeds.band_change_alerts,
    feeds.score_restatements,
    studies.profile_history,
    studies.stress_episodes,
    studies.smoothed_stress,
    studies.intervention_backtest,
    studies.income_shock_recovery,
    studies.declared_income_gap,
    studies.calendar_filled_scores,
    studies.band_transitions,
    studies.band_outlook,
    studies.score_drift,
    studies.weekly_cohort_cashflow,
    studies.category_mix_by_band,
    studies.high_risk_merchants,
    studies.payday_loan_chains,
    studies.missed_bills,
    studies.velocity_peaks,
    studies.merge_stress_periods,
    studies.tag_stress_periods,
    studies.stress_period_spend_lift,
    studies.stress_onset_profile,
    studies.weight_scenarios,
    studies.score_threshold_curve,
    studies.component_correlations,
]
SQL_DEFINITIONS = {
    **{query: query.__name__ for query in QUERIES_WITH_MATCHING_SQL_NAMES},
    models.sql_model_access: "users_by_priority_band",
    jobs.daily_refresh: "daily_report",
    jobs.daily_refresh_restart: "gated_user_risk_profile",
    jobs.daily_refresh_from_feeds: "two_daily_runs",
    jobs.reopen_model_layers: "reopened_layers",
    studies.score_drivers: "largest_contributions",
    jobs.refresh_marts: "refresh_summary",
    jobs.layered_model_build: "published_user_risk_profile",
    jobs.export_marts_json: "user_risk_export",
    jobs.dashboard_extracts: "extract_sizes",
    jobs.export_users_csv: "exported_users",
    jobs.load_transactions: "loaded_transactions",
    jobs.load_users: "loaded_users",
    jobs.bootstrap_warehouse: "loaded_cohort_health",
    feeds.upsert_transactions: "merged_transactions",
    feeds.upsert_users: "merged_users",
    feeds.incremental_stress_scores: "merged_stress_scores",
    feeds.incremental_marts: "merged_cohort_health",
    feeds.backfill_score_months: "backfilled_scores",
    streams.stream_monthly_cashflow: "monthly_cashflow",
    streams.stream_payday_alerts: "payday_alerts",
    streams.stream_cohort_spend_7d: "cohort_spend_7d",
    streams.stream_spend_velocity: "current_velocity",
    streams.stream_stage_transactions: "staged_messages",
    streams.stream_feed_quality: "feed_quality",
    streams.stream_upsert_transactions: "merged_transactions",
    streams.stream_risk_profiles: "merged_user_risk_profile",
}
ORDERED_QUERIES = [
    dashboard.platform_timeline,
    dashboard.cohort_trend,
    dashboard.cohort_components,
    dashboard.rank_by_priority,
    dashboard.top_risk_users,
    dashboard.intervention_candidates,
]
QUERIES_WITH_ROWS_ON_EMPTY_INPUT = [
    models.kpi_summary,
    quality.quality_report,
    jobs.daily_refresh,
    jobs.daily_refresh_from_feeds,
    jobs.reopen_model_layers,
    jobs.dashboard_panels,
    studies.score_threshold_curve,
    studies.component_correlations,
]


@pytest.mark.parametrize("query", ORDERED_QUERIES)
def test_ordered_report_matches_sql_definition(spark, mixed_book, query):
    assert_same_rows(
        query(spark, mixed_book),
        run_duckdb_query(mixed_book, query.__name__),
        ordered=True,
    )


@pytest.mark.parametrize(
    "query", [models.stress_scores, models.cohort_health, dashboard.top_risk_users]
)
def test_query_matches_sql_definition_on_medium_dataset(spark, medium_book, query):
    assert_same_rows(
        query(spark, medium_book), run_duckdb_query(medium_book, query.__name__)
    )


@pytest.mark.parametrize("query", QUERIES_WITH_ROWS_ON_EMPTY_INPUT)
def test_query_matches_sql_definition_on_empty_dataset(spark, empty_book, query):
    assert_same_rows(
        query(spark, empty_book), run_duckdb_query(empty_book, SQL_DEFINITIONS[query])
    )
