"""Data quality checks on the sources, feeds and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finstress.cluster.scratch import ScratchSpace, checkpoint
from finstress.operators import coverage, marts, quality
from finstress.plans.models import Models
from finstress.sources.tables import read_history, read_source


def source_volume_gate(spark: SparkSession, source: str) -> DataFrame:
    """Check both sources against minimum row counts to detect incomplete data."""
    return quality.source_volume_gate(*read_history(spark, source))


def source_tests(spark: SparkSession, source: str) -> DataFrame:
    """Check that keys are unique and non-null, and that transaction types and cohorts have accepted values."""
    return quality.source_tests(*read_history(spark, source))


def feed_tests(spark: SparkSession, source: str) -> DataFrame:
    """Run the source tests on each day's messages in both feeds."""
    return quality.feed_tests(
        read_source(spark, source, "transaction_feed"),
        read_source(spark, source, "user_feed"),
    )


def output_quality_checks(spark: SparkSession, source: str) -> DataFrame:
    """Check that the marts are ready to publish: scores are non-null and in range, and all cohorts are covered."""
    with ScratchSpace(spark, "checks") as scratch:
        scores_df = scratch.keep(
            Models.read(spark, source).stress_scores.select(*marts.SCORE_INPUTS)
        )
        return checkpoint(
            quality.output_quality_checks(
                marts.user_risk_profile(scores_df), marts.cohort_health(scores_df)
            )
        )


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Combine the volume checks, source tests and output checks into a single report."""
    checks = (source_volume_gate, source_tests, output_quality_checks)
    return quality.quality_report(*(check(spark, source) for check in checks))


def staging_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile monthly raw transaction counts and amounts, grouped by inclusion status and reason."""
    return coverage.staging_reconciliation(*read_history(spark, source))


def double_charges(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate charges and the amount by which they inflate the totals."""
    return coverage.double_charges(read_source(spark, source, "raw_transactions"))


def unscored_users(spark: SparkSession, source: str) -> DataFrame:
    """Find users with no profile or a stale current score."""
    return coverage.unscored_users(*read_history(spark, source))
