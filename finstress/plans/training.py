"""Jobs that fit a model or sketch on historical data, save it under ``output`` and apply the saved artifact."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from finstress.analytics import sketches
from finstress.cluster.scratch import ScratchSpace, checkpoint
from finstress.learning import (
    cohorts,
    next_month,
    segments,
    stress_periods,
    unusual_spending,
)
from finstress.learning.linear import LogisticModel
from finstress.plans.models import Models
from finstress.sources.tables import read_history
from finstress.sources.warehouse import Warehouse


def classify_stress_periods(
    spark: SparkSession, source: str, output: str, retrain: bool = True
) -> DataFrame:
    """Train on labelled transactions before the cutoff, and score transactions on or after it."""
    features_df = stress_periods.transaction_features(*read_history(spark, source))
    return _predict_with_latest_model(
        features_df,
        f"{output}/stress_period_model",
        stress_periods.train,
        stress_periods.predict,
        retrain,
    )


def predict_next_month(
    spark: SparkSession, source: str, output: str, retrain: bool = True
) -> DataFrame:
    """Train on outcomes before the cutoff, and score user-months on or after it."""
    features_df = next_month.build_monthly_features(
        Models.read(spark, source).stress_scores
    )
    return _predict_with_latest_model(
        features_df,
        f"{output}/next_month_model",
        next_month.train,
        next_month.predict,
        retrain,
    )


def classify_cohorts(
    spark: SparkSession, source: str, output: str, retrain: bool = True
) -> DataFrame:
    """Train on established users, and predict the cohort of all other users."""
    features_df = cohorts.build_user_features(*read_history(spark, source))
    return _predict_with_latest_model(
        features_df, f"{output}/cohort_model", cohorts.train, cohorts.predict, retrain
    )


def segment_users(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Cluster the users, save the centroids, and return each user's segment."""
    features_df = checkpoint(
        segments.build_behavior_features(Models.read(spark, source).stress_scores)
    )
    assignments_df = segments.assign_segments(features_df)
    centroids_df = _materialize_table(
        segments.segment_centres(assignments_df), output, "segment_centres"
    )
    return segments.compute_centroid_distances(assignments_df, centroids_df)


def flag_unusual_spending(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Fit and save user spending baselines and category priors, then use them to flag anomalous purchases."""
    transactions_df, users_df = read_history(spark, source)
    warehouse = Warehouse(spark, output)
    baselines_df = warehouse.replace(
        "spending_habits",
        unusual_spending.fit_user_baselines(transactions_df, users_df),
    )
    priors_df = warehouse.replace(
        "spending_norms", unusual_spending.fit_category_priors(baselines_df)
    )
    warehouse.publish()
    return unusual_spending.flag_anomalies(transactions_df, baselines_df, priors_df)


def sketch_active_users(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Save monthly active-user sketches, and estimate trailing-window counts from the sketches alone."""
    sketches_df = _materialize_table(
        sketches.build_activity_sketches(*read_history(spark, source)),
        output,
        "activity_sketches",
    )
    return sketches.estimate_trailing_active_users(sketches_df)


def _predict_with_latest_model(
    features_df: DataFrame,
    model_dir: str,
    train: Callable[[DataFrame], LogisticModel],
    predict: Callable[[LogisticModel, DataFrame], DataFrame],
    retrain: bool,
) -> DataFrame:
    """Predict with the latest model in ``model_dir``, first training and saving a new one if ``retrain`` is set."""
    if retrain:
        features_df = ScratchSpace(features_df.sparkSession, "features").keep(
            features_df
        )
        train(features_df).save(features_df.sparkSession, model_dir)
    return predict(LogisticModel.load(features_df.sparkSession, model_dir), features_df)


def _materialize_table(df: DataFrame, output: str, table_name: str) -> DataFrame:
    warehouse = Warehouse(df.sparkSession, output)
    stored_df = warehouse.replace(table_name, df)
    warehouse.publish()
    return stored_df
