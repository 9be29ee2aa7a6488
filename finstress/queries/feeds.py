"""Batch jobs that apply the change feeds to the stored history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finstress.cluster.scratch import create_scratch_dir
from finstress.plans import backfill, incremental, upserts
from finstress.sources.tables import read_source


def upsert_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Upsert new, late-arriving and corrected transactions, and return the merged transaction table."""
    return upserts.upsert(
        spark, source, create_scratch_dir(spark, "upsert"), upserts.TRANSACTIONS
    )


def upsert_users(spark: SparkSession, source: str) -> DataFrame:
    """Upsert new and changed accounts, and return the merged user table."""
    return upserts.upsert(
        spark, source, create_scratch_dir(spark, "upsert"), upserts.USERS
    )


def user_attribute_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the SCD Type 2 history of each user's cohort, state and declared income, with validity periods."""
    return upserts.record_user_history(
        spark, source, create_scratch_dir(spark, "user-history")
    )


def incremental_stress_scores(spark: SparkSession, source: str) -> DataFrame:
    """Apply both feeds, rescore only the affected users, and return the stored scores."""
    warehouse = incremental.apply_feeds(
        spark, source, create_scratch_dir(spark, "scores"), incremental.KEEP_SCORES
    )
    return warehouse.table(incremental.SCORES)


def incremental_marts(spark: SparkSession, source: str) -> DataFrame:
    """Update all three stored marts with both feeds, and return cohort health."""
    return incremental.apply_feeds(
        spark, source, create_scratch_dir(spark, "marts")
    ).table("cohort_health")


def band_change_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Apply the feeds, and return alerts for users who entered, worsened within or left the at-risk bands."""
    warehouse = incremental.apply_feeds(
        spark, source, create_scratch_dir(spark, "alerts"), incremental.KEEP_ALERTS
    )
    return warehouse.table(incremental.ALERTS).drop("version")


def backfill_score_months(
    spark: SparkSession,
    source: str,
    first: date = date(2024, 10, 1),
    last: date = date(2024, 12, 1),
) -> DataFrame:
    """Backfill a range of months from corrected transactions, and return the score archive."""
    return backfill.backfill_months(
        spark, source, create_scratch_dir(spark, "backfill"), first, last
    )


def score_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Return the published monthly scores that late-arriving and corrected transactions would change."""
    history_df = upserts.TRANSACTIONS.history(spark, source)
    users_df = read_source(spark, source, "raw_users")
    return incremental.preview_restatements(
        history_df, users_df, read_source(spark, source, "transaction_feed")
    )
