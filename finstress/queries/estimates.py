"""Approximate and machine learning queries. Sketches and models are saved, then used to compute the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finstress.analytics import sketches
from finstress.cluster.scratch import create_scratch_dir
from finstress.learning import score_fit
from finstress.operators.scores import labelled_scores
from finstress.plans import training
from finstress.plans.models import Models
from finstress.sources.tables import read_history, read_source


def approx_cohort_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and 90th percentile stress score per cohort and month, within 0.1% rank error."""
    return sketches.approx_cohort_percentiles(Models.read(spark, source).stress_scores)


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate purchase amount quantiles per cohort and category, within 0.1% rank error."""
    return sketches.approx_amount_quantiles(*read_history(spark, source))


def approx_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct active users and payday borrowers per cohort over trailing months."""
    return training.sketch_active_users(
        spark, source, create_scratch_dir(spark, "sketches")
    )


def approx_heavy_hitters(spark: SparkSession, source: str) -> DataFrame:
    """Find accounts and merchants with roughly 1% or more of all transactions."""
    return sketches.find_heavy_hitters(read_source(spark, source, "raw_transactions"))


def stress_period_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Train on earlier labels and predict the probability that each recent transaction falls in a stress period."""
    return training.classify_stress_periods(
        spark, source, create_scratch_dir(spark, "model")
    )


def next_month_risk_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict the probability of being at risk next month for each recent user-month."""
    return training.predict_next_month(
        spark, source, create_scratch_dir(spark, "model")
    )


def cohort_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Predict the cohort of new users and of users whose cohort is missing or invalid."""
    return training.classify_cohorts(spark, source, create_scratch_dir(spark, "model"))


def behavior_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster users into six segments by observed behavior."""
    return training.segment_users(spark, source, create_scratch_dir(spark, "model"))


def unusual_spending_model(spark: SparkSession, source: str) -> DataFrame:
    """Return each purchase with the user's baseline amount for its category and an anomaly flag."""
    return training.flag_unusual_spending(
        spark, source, create_scratch_dir(spark, "model")
    )


def learned_score_weights(spark: SparkSession, source: str) -> DataFrame:
    """Fit component weights to the stress labels, and return them alongside the standard weights."""
    return score_fit.fit_score_weights(labelled_scores(*read_history(spark, source)))


def score_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Map each score to a calibrated probability of labelled stress."""
    return score_fit.calibrate_scores(labelled_scores(*read_history(spark, source)))
