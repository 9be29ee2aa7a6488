"""Queries for the dashboard panels and worklists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finstress.operators import reports, worklists
from finstress.plans.models import Models
from finstress.sources.tables import read_history, read_source


def platform_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Return the monthly share of users in each band, with the platform stress index."""
    return reports.platform_timeline(Models.read(spark, source).cohort_health)


def cohort_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean score per month and cohort."""
    return reports.cohort_trend(Models.read(spark, source).stress_scores)


def cohort_components(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean of each score component per cohort."""
    return reports.cohort_components(Models.read(spark, source).stress_scores)


def component_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Return the per-cohort component means in long format for charting."""
    return reports.component_breakdown(cohort_components(spark, source))


def cohort_latest(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest health metrics for each cohort."""
    return reports.cohort_latest(Models.read(spark, source).cohort_health)


def cohort_persistence(spark: SparkSession, source: str) -> DataFrame:
    """Return high-stress persistence metrics for each cohort."""
    return reports.cohort_persistence(Models.read(spark, source).user_risk_profile)


def distinct_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct values for the cohort filter."""
    return reports.distinct_cohorts(*read_history(spark, source))


def segment_health_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate current stress by cohort, state and age decade, including all subtotals."""
    models = Models.read(spark, source)
    return reports.segment_health_rollup(models.user_risk_profile, models.users)


def rank_by_priority(spark: SparkSession, source: str) -> DataFrame:
    """Rank all users by intervention priority."""
    return worklists.rank_by_priority(Models.read(spark, source).user_risk_profile)


def top_risk_users(spark: SparkSession, source: str) -> DataFrame:
    """Return the full profiles of the 500 highest-priority users."""
    return worklists.top_risk_users(Models.read(spark, source).user_risk_profile)


def segment_filter(spark: SparkSession, source: str) -> DataFrame:
    """Return the full profiles of users matching the default filter: CRITICAL or HIGH, in any cohort."""
    return worklists.segment_filter(Models.read(spark, source).user_risk_profile)


def intervention_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 20 intervention candidates in the CRITICAL and HIGH stress bands."""
    return worklists.intervention_candidates(
        Models.read(spark, source).user_risk_profile
    )


def segment_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Return the intervention candidates for each saved filter."""
    filters_df = read_source(spark, source, "segment_filters")
    return worklists.segment_candidates(
        Models.read(spark, source).user_risk_profile, filters_df
    )
