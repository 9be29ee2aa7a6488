"""Tests for ML models: holdout performance, data leakage and agreement with reference implementations."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from finstress import rules
from finstress.learning import cohorts, linear, score_fit, segments
from finstress.learning.linear import LogisticModel, fit_logistic
from finstress.plans import training
from finstress.queries import estimates
from finstress.sources.warehouse import Warehouse
from tests.by_hand import group_rows
from tests.support import (
    assert_same_rows,
    collect_rows_by_key,
    collect_rows,
    run_duckdb_query,
    table_rows,
    make_transaction,
    user,
    write_tables,
)

CUTOFF = date(2024, 7, 1)
COMPONENTS = [f"score_{name}" for name in rules.COMPONENTS]


@pytest.fixture(params=["medium_book", "odd_book"])
def book(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small_book", "medium_book"])
def realistic_book(request):
    return request.getfixturevalue(request.param)


def area_under_curve(labels, scores):
    labels = np.asarray(labels, dtype=bool)
    ranks = pd.Series(list(scores)).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def log_loss(labels, probabilities):
    return -np.log(
        np.where(np.asarray(labels, dtype=bool), probabilities, 1 - probabilities)
    ).mean()


def test_stress_period_classifier_outperforms_high_risk_flag(spark, realistic_book):
    staged = pd.DataFrame(
        run_duckdb_query(realistic_book, "stage_transactions")
    ).dropna(subset="transaction_date")
    train_set = staged[staged.transaction_date < CUTOFF]
    test_set = staged[staged.transaction_date >= CUTOFF]
    predictions = pd.DataFrame(
        collect_rows(estimates.stress_period_classifier(spark, realistic_book))
    )
    assert sorted(predictions.transaction_id) == sorted(test_set.transaction_id)
    assert predictions.stress_probability.between(0, 1).all()

    holdout = predictions.merge(test_set[["transaction_id", "is_high_risk"]]).dropna(
        subset="is_stress_period"
    )
    labels = holdout.is_stress_period
    probabilities = holdout.stress_probability
    assert (
        area_under_curve(labels, probabilities)
        >= area_under_curve(labels, holdout.is_high_risk) + 0.05
    )
    assert log_loss(labels, probabilities) < log_loss(
        labels, train_set.is_stress_period.dropna().astype(float).mean()
    )


def test_next_month_risk_model_is_comparable_to_stress_score_baseline(
    spark, realistic_book
):
    scores = pd.DataFrame(run_duckdb_query(realistic_book, "stress_scores")).dropna(
        subset="txn_month"
    )
    scores["number"] = [month.year * 12 + month.month for month in scores.txn_month]
    is_at_risk = scores.stress_band.isin(rules.AT_RISK_BANDS).astype(float)
    outcomes = scores.assign(number=scores.number - 1, outcome=is_at_risk)
    scores = scores.merge(outcomes[["user_id", "number", "outcome"]], how="left")
    predictions = pd.DataFrame(
        collect_rows(estimates.next_month_risk_model(spark, realistic_book))
    ).merge(scores)
    assert len(predictions) == (scores.txn_month >= CUTOFF).sum()
    assert predictions.next_at_risk.astype(float).equals(predictions.outcome)
    assert predictions.risk_probability.between(0, 1).all()

    holdout = predictions.dropna(subset="outcome")
    labels = holdout.outcome
    probabilities = holdout.risk_probability
    assert (
        area_under_curve(labels, probabilities)
        >= area_under_curve(labels, holdout.behavioral_stress_score) - 0.02
    )
    train_base_rate = scores[scores.txn_month < date(2024, 6, 1)].outcome.mean()
    assert log_loss(labels, probabilities) < log_loss(labels, train_base_rate)


def test_training_uses_only_rows_before_cutoff(spark, odd_book, output):
    training.classify_stress_periods(spark, odd_book, output)
    label_counts = Counter(
        row["is_stress_period"]
        for row in run_duckdb_query(odd_book, "stage_transactions")
        if (row["transaction_date"] or CUTOFF) < CUTOFF
    )
    assert LogisticModel.load(spark, f"{output}/stress_period_model").class_rows == [
        label_counts[False],
        label_counts[True],
    ]


def test_saved_model_predicts_without_retraining(spark, odd_book, worked_book, output):
    initial_predictions = collect_rows(
        training.classify_cohorts(spark, odd_book, output)
    )
    assert_same_rows(
        training.classify_cohorts(spark, odd_book, output, retrain=False),
        initial_predictions,
    )
    assert all(
        row.predicted_cohort
        for row in training.classify_cohorts(
            spark, worked_book, output, False
        ).collect()
    )


def test_cohort_classifier_outperforms_majority_class_baseline(spark, medium_book):
    profiled_user_ids = {
        row["user_id"] for row in run_duckdb_query(medium_book, "user_risk_profile")
    }
    train_user_ids = {
        row["user_id"]
        for row in table_rows(medium_book, "raw_users")
        if row["cohort"] in rules.COHORTS
        and (row["created_at"] or cohorts.CUTOFF) < cohorts.CUTOFF
    }
    predictions = pd.DataFrame(
        collect_rows(estimates.cohort_classifier(spark, medium_book))
    )
    assert sorted(predictions.user_id) == sorted(profiled_user_ids - train_user_ids)
    assert (
        predictions.predicted_cohort.isin(rules.COHORTS).all()
        and predictions.confidence.between(0, 1).all()
    )
    holdout = predictions[predictions.cohort.isin(rules.COHORTS)]
    baseline_accuracy = holdout.cohort.value_counts(normalize=True).max()
    assert (
        holdout.predicted_cohort == holdout.cohort
    ).mean() >= baseline_accuracy + 0.1


def test_cohort_predictions_are_null_without_training_data(spark, worked_book):
    predictions = estimates.cohort_classifier(spark, worked_book).collect()
    assert [(row.predicted_cohort, row.confidence) for row in predictions] == [
        (None, None)
    ] * 3


def test_fit_logistic_handles_classes_missing_from_training_data(spark):
    df = spark.range(40).selectExpr("double(id) AS x", "if(id < 20, 'a', 'b') AS kind")
    multiclass_model = fit_logistic(
        df, ["x"], "kind", penalty=0.01, classes=["a", "z", "b", "y"]
    )
    assert [
        np.argmax(row.probabilities) for row in multiclass_model.predict(df).collect()
    ] == [0] * 20 + [2] * 20
    binary_model = fit_logistic(df, ["x"], "kind", penalty=0.01, classes=["z", "b"])
    assert binary_model.predict(df).first().probabilities == pytest.approx(
        [1 / 22, 21 / 22]
    )


def fit_ridge_logistic(features, labels, penalty):
    """Fit L2-regularized logistic regression with damped Newton steps. The first coefficient is the intercept."""
    features = np.column_stack([np.ones(len(features)), features])
    ridge = np.diag([0] + [penalty] * (features.shape[1] - 1))

    def compute_loss(weights):
        return (
            np.logaddexp(0, features @ weights) - labels * (features @ weights)
        ).mean() + weights @ ridge @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(60):
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = (features.T * probabilities * (1 - probabilities)) @ features / len(
            features
        ) + ridge
        step = np.linalg.solve(
            hessian,
            features.T @ (probabilities - labels) / len(features) + ridge @ weights,
        )
        weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=compute_loss
        )
    return weights


def test_learned_weights_match_reference_solver(spark, book):
    labelled = pd.DataFrame(run_duckdb_query(book, "labelled_scores"))
    expected = fit_ridge_logistic(
        labelled[COMPONENTS].to_numpy(),
        labelled.is_stressed.to_numpy(dtype=float),
        0.001,
    )
    terms = estimates.learned_score_weights(spark, book).collect()
    assert [row.term for row in terms] == ["intercept", *rules.COMPONENTS]
    assert {row.training_rows for row in terms} == {len(labelled)}
    assert [row.standard_weight for row in terms] == [
        None,
        0.25,
        0.2,
        0.15,
        0.2,
        0.1,
        0.05,
        0.05,
    ]
    assert [row.coefficient for row in terms] == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize("is_stressed", [True, False])
def test_learned_weights_handle_extreme_negative_outlier(
    spark, small_book, is_stressed
):
    labelled = pd.DataFrame(run_duckdb_query(small_book, "labelled_scores"))[
        ["is_stressed", *COMPONENTS]
    ]
    labelled.loc[0, ["is_stressed", "score_spend_pressure"]] = is_stressed, -1e9
    expected = fit_ridge_logistic(
        labelled[COMPONENTS].to_numpy(),
        labelled.is_stressed.to_numpy(dtype=float),
        0.001,
    )
    terms = score_fit.fit_score_weights(spark.createDataFrame(labelled)).collect()
    assert [row.coefficient for row in terms] == pytest.approx(expected, abs=1e-3)


def test_learned_weights_are_null_for_single_class_data(spark, tmp_path):
    stressed_transaction = make_transaction(
        "t", "u", "2024-01-01", is_stress_period=True
    )
    source = write_tables(
        tmp_path, raw_transactions=[stressed_transaction], raw_users=[user("u")]
    )
    terms = estimates.learned_score_weights(spark, source).collect()
    assert [(row.training_rows, row.coefficient) for row in terms] == [(1, None)] * 8


def test_calibration_pools_adjacent_violators(spark, book):
    score_counts = [
        {
            "score_bp": points,
            "user_months": len(rows),
            "stressed_months": sum(row["is_stressed"] for row in rows),
        }
        for (points,), rows in sorted(
            group_rows(run_duckdb_query(book, "labelled_scores"), "points").items()
        )
    ]
    pools = []
    for counts in score_counts:
        pool = np.array([counts["stressed_months"], counts["user_months"], 1])
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    probabilities = [
        float(stressed_months / user_months)
        for stressed_months, user_months, pool_size in pools
        for _ in range(pool_size)
    ]
    expected = [
        {**counts, "stress_probability": probability}
        for counts, probability in zip(score_counts, probabilities)
    ]
    assert_same_rows(estimates.score_calibration(spark, book), expected)


def test_segmentation_converges_to_compact_clusters(spark, book, output):
    features = (
        pd.DataFrame(run_duckdb_query(book, "stress_scores"))
        .groupby("user_id")[COMPONENTS]
        .mean()
    )
    assignments = (
        pd.DataFrame(collect_rows(training.segment_users(spark, book, output)))
        .set_index("user_id")
        .sort_index()
    )
    assert assignments.index.equals(features.index)
    centroids = features.groupby(assignments.segment).mean()
    assert list(centroids.index) == list(range(6))
    stored_centroids_df = (
        Warehouse(spark, output)
        .table("segment_centres")
        .orderBy("segment")
        .select(*rules.COMPONENTS)
    )
    assert np.array(stored_centroids_df.collect()) == pytest.approx(
        centroids.to_numpy()
    )

    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(features)), assignments.segment]
    assert assignments.centre_distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (distances.argmin(axis=1) == assignments.segment).mean() >= 0.98
    assert (assignments.centre_distance**2).sum() <= (
        (features - features.mean()) ** 2
    ).to_numpy().sum() / 2


def test_unusual_spending_uses_per_user_baselines(spark, tmp_path):
    rng = random.Random(11)
    baseline_amounts = {f"u{index}": 20 * (1 + index) for index in range(30)}
    purchases = [
        make_transaction(
            f"{user_id}-{n}",
            user_id,
            "2024-01-01",
            category,
            round(baseline * rng.lognormvariate(0, 0.2), 2),
        )
        for user_id, baseline in baseline_amounts.items()
        for n, category in enumerate(["groceries", None] * 20)
    ]
    anomalies = [
        make_transaction("splurge", "u0", "2024-02-01", amount=400),
        make_transaction("no category", "u1", None, None, 900),
    ]
    non_anomalies = [
        make_transaction("same amount", "u19", "2024-02-01", amount=400),
        make_transaction("first", "u2", "2024-02-01", "travel", 5000),
    ]
    excluded = [
        make_transaction("refund", "u0", None, amount=-5),
        make_transaction("pay", "u0", None, kind="credit"),
        make_transaction("orphan", "x", None),
    ]
    transactions = purchases + anomalies + non_anomalies + excluded
    source = write_tables(
        tmp_path,
        raw_transactions=transactions,
        raw_users=[user(user_id) for user_id in baseline_amounts],
    )

    scored_by_id = collect_rows_by_key(
        "transaction_id", estimates.unusual_spending_model(spark, source)
    )
    flagged_ids = {txn_id for txn_id, row in scored_by_id.items() if row["is_unusual"]}
    assert set(scored_by_id) == {
        row["transaction_id"] for row in purchases + anomalies + non_anomalies
    }
    assert {"splurge", "no category"} <= flagged_ids and not flagged_ids & {
        "same amount",
        "first",
    }
    assert len(flagged_ids) < 0.01 * len(scored_by_id)
    assert scored_by_id["splurge"]["usual_amount"] == pytest.approx(20, rel=0.25)


@pytest.mark.parametrize(
    ("module", "query"),
    [(linear, estimates.cohort_classifier), (segments, estimates.behavior_segments)],
)
def test_fit_raises_when_not_converged(spark, small_book, monkeypatch, module, query):
    monkeypatch.setattr(module, "MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        query(spark, small_book)
