"""Streaming job queries. Each replays the source folder in several deliveries, restarting the job between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finstress.cluster.scratch import create_scratch_dir
from finstress.operators.feeds import VERSION_COLUMNS
from finstress.streaming.catalog import STREAMING_JOBS


def stream_monthly_cashflow(spark: SparkSession, source: str) -> DataFrame:
    """Update each user's month-to-date totals as transactions arrive."""
    return _replay("monthly-cashflow", spark, source)


def stream_payday_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Emit one alert for each month in which a user took a second payday loan."""
    return _replay("payday-alerts", spark, source)


def stream_cohort_spend_7d(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each cohort's spend and high-risk spend over a seven-day sliding window."""
    return _replay("cohort-spend", spark, source).select(
        "cohort", "last_day", "txn_count", "spend", "high_risk_spend"
    )


def stream_spend_velocity(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's current spend velocity from out-of-order transactions."""
    return _replay("spend-velocity", spark, source)


def stream_stage_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Stage each valid transaction feed message exactly once."""
    return _replay("staging", spark, source)


def stream_feed_quality(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicates, missing keys, unknown users and late rows in the transaction feed per posting day."""
    return _replay("feed-quality", spark, source)


def stream_upsert_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Upsert feed messages into the transaction table."""
    return _replay("upserts", spark, source).drop(*VERSION_COLUMNS)


def stream_risk_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Incrementally update each user's risk profile from the transaction and user feeds."""
    return _replay("risk-profiles", spark, source)


def stream_live_band_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Log an alert when a user's month-to-date score enters, escalates within or leaves the at-risk bands."""
    return _replay("band-alerts", spark, source)


def _replay(job: str, spark: SparkSession, source: str) -> DataFrame:
    return STREAMING_JOBS[job].replay(spark, source, create_scratch_dir(spark, job))
