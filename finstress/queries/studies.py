"""Analytical queries on user history, spending and score validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finstress.analytics import (
    backtest,
    bands,
    histories,
    propagation,
    spending,
    validation,
)
from finstress.operators import periods
from finstress.operators.scores import labelled_scores
from finstress.plans.models import Models
from finstress.sources.tables import read_history, read_source


def profile_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's risk profile as of the end of every active month."""
    return histories.build_profile_history(Models.read(spark, source).stress_scores)


def intervention_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest the exported intervention list at each month end for turnover and prediction of next month's stress."""
    return backtest.backtest_interventions(*read_history(spark, source))


def stress_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Find each run of months that a user spent in HIGH or CRITICAL stress, and whether it ended."""
    return histories.find_stress_episodes(Models.read(spark, source).stress_scores)


def smoothed_stress(spark: SparkSession, source: str) -> DataFrame:
    """Compute an exponentially weighted moving average of each user's stress score."""
    return histories.compute_stress_ewma(Models.read(spark, source).stress_scores)


def score_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Return the three components that contribute most to each at-risk user's current score."""
    return histories.largest_contributions(Models.read(spark, source).stress_scores)


def income_shock_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Compute the recovery time after each income shock."""
    return histories.compute_income_shock_recovery(
        Models.read(spark, source).income_signals
    )


def declared_income_gap(spark: SparkSession, source: str) -> DataFrame:
    """Compare each user's declared income with their observed income."""
    models = Models.read(spark, source)
    return histories.compute_declared_income_gap(models.monthly_cashflow, models.users)


def calendar_filled_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute scores on a gap-filled calendar, treating missing income as zero."""
    return histories.compute_gap_filled_scores(Models.read(spark, source).stress_scores)


def band_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count month-over-month band transitions per cohort."""
    return bands.count_band_transitions(Models.read(spark, source).stress_scores)


def band_outlook(spark: SparkSession, source: str) -> DataFrame:
    """Forecast each cohort's band distribution twelve months ahead."""
    return bands.forecast_band_distribution(Models.read(spark, source).stress_scores)


def score_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure month-over-month drift in each cohort's band distribution."""
    return bands.compute_score_drift(Models.read(spark, source).cohort_health)


def weekly_cohort_cashflow(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate weekly income, spend and high-risk spend per cohort."""
    return spending.compute_weekly_cohort_cashflow(*read_history(spark, source))


def category_mix_by_band(spark: SparkSession, source: str) -> DataFrame:
    """Break down spend by category for each stress band."""
    models = Models.read(spark, source)
    return spending.compute_category_mix_by_band(
        models.transactions, models.stress_scores
    )


def high_risk_merchants(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 20 merchants in each high-risk category by spend from stressed users."""
    models = Models.read(spark, source)
    return spending.rank_high_risk_merchants(models.transactions, models.stress_scores)


def payday_loan_chains(spark: SparkSession, source: str) -> DataFrame:
    """Find sequences of payday loans taken at most 30 days apart."""
    return spending.find_payday_loan_chains(*read_history(spark, source))


def missed_bills(spark: SparkSession, source: str) -> DataFrame:
    """Find months in which an active user missed a rent or utility bill that they had paid regularly."""
    return spending.find_missed_bills(*read_history(spark, source))


def velocity_peaks(spark: SparkSession, source: str) -> DataFrame:
    """Return the peak spend velocity and the stress score for each user-month."""
    models = Models.read(spark, source)
    return spending.find_velocity_peaks(models.spend_velocity, models.stress_scores)


def merchant_stress_propagation(spark: SparkSession, source: str) -> DataFrame:
    """Propagate stress over the user-merchant graph to find risky merchants outside the fixed categories."""
    models = Models.read(spark, source)
    return propagation.propagate_stress(models.transactions, models.user_risk_profile)


def merge_stress_periods(spark: SparkSession, source: str) -> DataFrame:
    """Merge each user's recorded stress periods into non-overlapping intervals."""
    return periods.merge_stress_periods(read_source(spark, source, "stress_periods"))


def tag_stress_periods(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each transaction falls within one of its user's recorded stress periods."""
    transactions = read_source(spark, source, "raw_transactions")
    tagged = periods.tag_stress_periods(
        transactions, read_source(spark, source, "stress_periods")
    )
    return tagged.select("transaction_id", "user_id", "transaction_date", "in_period")


def stress_period_spend_lift(spark: SparkSession, source: str) -> DataFrame:
    """Compare purchase amounts inside and outside recorded stress periods."""
    return spending.compute_stress_period_spend_lift(
        *read_history(spark, source), read_source(spark, source, "stress_periods")
    )


def stress_onset_profile(spark: SparkSession, source: str) -> DataFrame:
    """Measure how scores change before and after the start of a recorded stress period."""
    merged_periods = merge_stress_periods(spark, source)
    return validation.compute_stress_onset_profile(
        Models.read(spark, source).stress_scores, merged_periods
    )


def weight_scenarios(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate how band assignments would change under each proposed weight set."""
    weight_sets = read_source(spark, source, "score_weights")
    return validation.weight_scenarios(
        Models.read(spark, source).stress_scores, weight_sets
    )


def score_threshold_curve(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate how well the score detects labelled stress at each threshold."""
    return validation.compute_threshold_curve(
        labelled_scores(*read_history(spark, source))
    )


def component_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations between score components."""
    return validation.compute_component_correlations(
        Models.read(spark, source).stress_scores
    )
