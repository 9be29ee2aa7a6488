"""Queries for the data models, from staged transactions to the three marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finstress.functions.sql_helpers import register_sql_helpers
from finstress.operators import scores, velocity
from finstress.plans.models import Models
from finstress.sources.tables import read_history

_USERS_BY_PRIORITY_BAND = """
    SELECT cohort, priority_band, user_count, at_risk_users,
           safe_ratio(at_risk_users, user_count) AS at_risk_share,
           safe_ratio(loans, months) AS loans_per_month
    FROM (
        SELECT cohort, priority_band,
               count(*) AS user_count,
               count_if(current_stress_band IN ('CRITICAL', 'HIGH')) AS at_risk_users,
               sum(total_payday_loans) AS loans,
               sum(active_months) AS months
        FROM (SELECT *, stress_band(intervention_priority) AS priority_band FROM user_risk_profile)
        GROUP BY cohort, priority_band
    )
"""


def stage_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Return the transactions of known users, enriched with calendar keys, flags and user attributes."""
    return Models.read(spark, source).stage_transactions


def spend_velocity(spark: SparkSession, source: str) -> DataFrame:
    """Return rolling spend, income and acceleration over each user's last 7 and 30 transactions."""
    return Models.read(spark, source).spend_velocity


def spend_velocity_days(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's rolling spend, income and acceleration over 7 and 30 calendar days."""
    return velocity.spend_velocity_days(*read_history(spark, source))


def monthly_cashflow(spark: SparkSession, source: str) -> DataFrame:
    """Return income, spend and risky spend per user and month."""
    return Models.read(spark, source).monthly_cashflow


def income_signals(spark: SparkSession, source: str) -> DataFrame:
    """Return income volatility, income shocks and spend shares per user and month."""
    return Models.read(spark, source).income_signals


def stress_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's monthly stress score with its components, band and trend."""
    return Models.read(spark, source).stress_scores


def latest_user_month(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's latest score row, including the signals and components omitted from the profile."""
    return scores.latest_user_month(Models.read(spark, source).stress_scores)


def cohort_health(spark: SparkSession, source: str) -> DataFrame:
    """Return the score distribution, band counts and at-risk share per cohort and month."""
    return Models.read(spark, source).cohort_health


def user_risk_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's latest stress score, lifetime metrics and intervention priority."""
    return Models.read(spark, source).user_risk_profile


def kpi_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return a single row of platform-wide KPIs over the full history."""
    return Models.read(spark, source).kpi_summary


def sql_model_access(spark: SparkSession, source: str) -> DataFrame:
    """Register the model views and SQL helpers, then compare priority bands with current stress in Spark SQL."""
    Models.read(spark, source).register_views()
    register_sql_helpers(spark)
    return spark.sql(_USERS_BY_PRIORITY_BAND)
