"""Validation of the stress score's weights, band thresholds and components."""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, inline, struct, trunc

from finstress.functions import exact, scoring
from finstress.functions.formulas import with_columns, named, project
from finstress.operators.cashflow import USER_MONTH
from finstress.operators.scores import IS_AT_RISK, SCORE_POINTS
from finstress.rules import COMPONENTS


def weight_scenarios(
    scores: DataFrame, weight_sets: DataFrame, per_pass: int = 1000
) -> DataFrame:
    """Compute band changes under each candidate weight set. Null weights default to 0; weights are not normalized.

    Weight sets are sent to every task as a single array. If there are more than ``per_pass``, they are split
    into batches, one per pass, to keep that array small.
    """
    num_batches = max(1, math.ceil(weight_sets.count() / per_pass))
    batches = (
        weight_sets.filter(f"pmod(hash(weight_set_id), {num_batches}) = {i}")
        for i in range(num_batches)
    )
    return reduce(
        DataFrame.union, (_evaluate_weight_batch(scores, batch) for batch in batches)
    )


def _evaluate_weight_batch(scores: DataFrame, weight_sets: DataFrame) -> DataFrame:
    weights_array = (
        weight_sets.fillna(0, list(COMPONENTS))
        .agg(collect_list(struct("weight_set_id", *COMPONENTS)))
        .scalar()
    )
    components = scores.select(
        "stress_band", *named(points=SCORE_POINTS, **scoring.EXACT_COMPONENTS)
    )
    scenarios = components.select("*", inline(weights_array))
    scenarios = with_columns(
        scenarios,
        trial=scoring.weighted_basis_points({name: name for name in COMPONENTS}),
    )
    return (
        with_columns(
            scenarios, trial_band=scoring.stress_band(exact.from_basis_points("trial"))
        )
        .groupBy("weight_set_id", "stress_band", "trial_band")
        .agg(
            *named(
                user_months="count(*)",
                avg_score_change=exact.from_basis_points(
                    "sum(trial - points) / count(*)"
                ),
            )
        )
    )


def compute_threshold_curve(labelled_scores: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each score threshold from 0% to 100%."""
    # Bin each score by the highest threshold it meets, or -1 if none. This reduces the data to at most 102 rows.
    highest_threshold = f"int(floor(greatest(-1, least(100, {SCORE_POINTS} / 100))))"
    thresholds = labelled_scores.sparkSession.range(101, numPartitions=1).selectExpr(
        "int(id) AS threshold_pct"
    )
    histogram = (
        labelled_scores.select(*named(threshold_pct=highest_threshold), "is_stressed")
        .unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(*named(stressed="count_if(is_stressed)", calm="count_if(NOT is_stressed)"))
    )
    at_or_above_window = (
        "OVER (ORDER BY threshold_pct ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    )
    at_or_below_window = "OVER (ORDER BY threshold_pct ROWS UNBOUNDED PRECEDING)"
    confusion_matrix = project(
        histogram,
        "threshold_pct",
        true_pos=f"sum(stressed) {at_or_above_window}",
        false_pos=f"sum(calm) {at_or_above_window}",
        false_neg=f"sum(stressed) {at_or_below_window} - stressed",
        true_neg=f"sum(calm) {at_or_below_window} - calm",
    )
    return with_columns(
        confusion_matrix.filter("threshold_pct >= 0"),
        precision_rate="try_divide(true_pos, true_pos + false_pos)",
        recall_rate="try_divide(true_pos, true_pos + false_neg)",
    )


def compute_stress_onset_profile(
    scores: DataFrame, periods: DataFrame, max_offset: int = 3
) -> DataFrame:
    """Compute the mean score per cohort for each month within ``max_offset`` months of a recorded stress onset.

    Onsets are pre-aggregated per user and month, so each score joins to at most one row per offset.
    The merge hint prevents a broadcast join, because Spark's size estimate ignores the rows added by the explode.
    """
    onsets = periods.groupBy(
        "user_id", trunc("start_date", "month").alias("onset_month")
    ).agg(*named(onsets="count(*)"))
    exploded_onsets = with_columns(
        onsets, month_offset=f"explode(sequence({-max_offset}, {max_offset}))"
    )
    return (
        with_columns(exploded_onsets, txn_month="add_months(onset_month, month_offset)")
        .hint("merge")
        .join(scores, list(USER_MONTH))
        .groupBy("cohort", "month_offset")
        .agg(
            *named(
                observations="sum(onsets)",
                avg_stress=exact.from_basis_points(
                    f"sum(onsets * {SCORE_POINTS}) / sum(onsets)"
                ),
                at_risk_share=f"sum(if({IS_AT_RISK}, onsets, 0)) / sum(onsets)",
            )
        )
    )


def compute_component_correlations(scores: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of components in one pass; null if either is constant."""
    pairs = list(combinations(COMPONENTS, 2))
    moments = scores.agg(
        *named(
            user_months="count(*)",
            **{name: _stddev_or_null(f"score_{name}") for name in COMPONENTS},
            **{f"{a}_with_{b}": f"covar_pop(score_{a}, score_{b})" for a, b in pairs},
        )
    )
    stack_args = ", ".join(
        f"'{a}', '{b}', user_months, try_divide({a}_with_{b}, {a} * {b})"
        for a, b in pairs
    )
    correlations = moments.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (component_a, component_b, user_months, correlation)"
    )
    return with_columns(
        correlations,
        correlation="if(abs(correlation) > 1, signum(correlation), correlation)",
    )


def _stddev_or_null(column: str) -> str:
    return f"if(min({column}) < max({column}), stddev_pop({column}), NULL)"
