"""Test the models against hand-calculated values and an exact-arithmetic reference implementation."""

import random
from datetime import date

import pytest

from finstress.operators import reports, scores
from finstress.plans.models import Models
from tests import by_hand
from tests.support import (
    assert_same_rows,
    collect_rows_by_key,
    collect_rows,
    table_rows,
    make_transaction,
    user,
)


def values(df, *columns):
    return [tuple(row) for row in df.select(*columns).orderBy(*columns[:2]).collect()]


@pytest.fixture(scope="module")
def worked(spark, worked_book):
    return Models.read(spark, worked_book)


def test_stress_scores_match_worked_example(worked):
    metrics = (
        "income_cv",
        "behavioral_stress_score",
        "stress_band",
        "stress_score_delta",
        "rolling_3m_avg_stress",
    )
    assert values(worked.stress_scores, "user_id", "txn_month", *metrics) == [
        ("u1", date(2024, 1, 1), None, 0.0417, "LOW", None, 0.0417),
        ("u1", date(2024, 2, 1), 0.8485, 0.725, "CRITICAL", 0.6833, 0.3834),
        ("u1", date(2024, 4, 1), 1.0715, 1.0, "CRITICAL", 0.275, 0.5889),
        ("u2", date(2024, 1, 1), None, 0.2, "LOW", None, 0.2),
        ("u2", date(2024, 2, 1), None, 0.0, "LOW", -0.2, 0.1),
        ("u2", date(2024, 3, 1), 0.0, 0.3, "MODERATE", 0.3, 0.1667),
        ("u3", date(2024, 1, 1), None, 0.01, "LOW", None, 0.01),
        ("u3", date(2024, 2, 1), 0.7071, 0.2, "LOW", 0.19, 0.105),
        ("u3", date(2024, 4, 1), 0.7071, 0.2, "LOW", 0.0, 0.1367),
    ]


def test_risk_profiles_match_worked_example(worked):
    metrics = (
        "lifetime_avg_stress",
        "high_stress_months",
        "stress_persistence_rate",
        "intervention_priority",
    )
    assert values(worked.user_risk_profile, "user_id", "latest_month", *metrics) == [
        ("u1", date(2024, 4, 1), 0.5889, 2, 0.6667, 0.78),
        ("u2", date(2024, 3, 1), 0.1667, 0, 0.0, 0.15),
        ("u3", date(2024, 4, 1), 0.1367, 0, 0.0, 0.1),
    ]


def test_cohort_health_matches_worked_example(worked):
    distressed_df = worked.cohort_health.filter("cohort = 'financially_distressed'")
    metrics = (
        "avg_stress_score",
        "stress_score_stddev",
        "stress_p50",
        "stress_p90",
        "rolling_3m_avg_stress",
    )
    assert values(distressed_df, "txn_month", "pct_at_risk", *metrics) == [
        (date(2024, 1, 1), 0.0, 0.0259, 0.0224, 0.0259, 0.0385, 0.0259),
        (date(2024, 2, 1), 50.0, 0.4625, 0.3712, 0.4625, 0.6725, 0.2442),
        (date(2024, 4, 1), 50.0, 0.6, 0.5657, 0.6, 0.92, 0.3628),
    ]


def test_kpis_match_worked_example(worked):
    assert tuple(worked.kpi_summary.first()) == (
        3,
        9,
        0.2974,
        2,
        0,
        22.22,
        0.912,
        0.6668,
        2,
    )


def test_platform_stress_weights_cohorts_equally(worked):
    february = collect_rows_by_key(
        "txn_month", reports.platform_timeline(worked.cohort_health)
    )[date(2024, 2, 1)]
    assert (
        february["pct_critical"],
        february["pct_low"],
        february["platform_stress"],
    ) == (33.33, 66.67, 0.2313)


def test_sunday_belongs_to_week_starting_previous_monday(models_of):
    staged = models_of(
        [make_transaction("t", "u", "2023-01-01")]
    ).stage_transactions.first()
    assert (staged.txn_month, staged.txn_week, staged.day_of_week) == (
        date(2023, 1, 1),
        date(2022, 12, 26),
        0,
    )


def test_stress_scores_with_custom_weights(worked):
    rescored_df = scores.stress_scores(
        worked.income_signals, {"payday_dependency": 60, "impulse_spend": 40}
    )
    assert values(
        rescored_df.filter("user_id = 'u1'"), "txn_month", "behavioral_stress_score"
    ) == [
        (date(2024, 1, 1), 0.0),
        (date(2024, 2, 1), 0.4),
        (date(2024, 4, 1), 1.0),
    ]


def assert_models_match_reference(models, transactions, users):
    expected = by_hand.compute_scores(by_hand.compute_cashflow(transactions, users))
    assert_same_rows(models.stress_scores, by_hand.as_floats(expected))
    assert_same_rows(
        models.cohort_health, by_hand.as_floats(by_hand.cohort_health(expected))
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_case_scores_match_reference(spark, settings, odd_book, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    transactions = table_rows(odd_book, "raw_transactions")
    users = table_rows(odd_book, "raw_users")
    assert_models_match_reference(Models.read(spark, odd_book), transactions, users)


def test_trillion_dollar_monthly_totals_preserve_precision(models_of):
    rng = random.Random(3)
    users = [user(f"u{i}") for i in range(20)]
    transactions = [
        make_transaction(
            f"{user_row['user_id']}-{month}-{category}",
            user_row["user_id"],
            f"2024-{month:02}-06",
            category,
            amount,
            txn_type,
        )
        for user_row in users
        for month in range(1, 7)
        for category, txn_type in (
            ("transfer_in", "credit"),
            ("rent", "debit"),
            ("atm_cash", "debit"),
        )
        for amount in [
            rng.choice([1, 2, 4, 5, 8, 16, 25, 32, 64]) * 1e11
            + rng.choice([0, 0, 0.01, -0.01])
        ]
    ]
    assert_models_match_reference(models_of(transactions, users), transactions, users)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_extreme_amounts_do_not_overflow(models_of, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    debits = {
        "sum": [2e15, 5],
        "vast": [1e300],
        "undone": [1e300, 19.99, -1e300],
        "over": [1e13],
        "under": [-1e20],
    }
    transactions = [
        make_transaction(f"{user_id}{x}", user_id, "2024-01-02", amount=x)
        for user_id in debits
        for x in debits[user_id]
    ]
    transactions += [
        make_transaction(user_id, user_id, "2024-01-01", "transfer_in", 0.01, "credit")
        for user_id in debits
    ]
    models = models_of(transactions)
    scores_by_user = collect_rows_by_key("user_id", models.stress_scores)
    assert [scores_by_user[user_id]["monthly_spend"] for user_id in debits] == [
        2000000000000005,
        1e300,
        19.99,
        1e13,
        -1e20,
    ]
    assert (
        scores_by_user["over"]["spend_to_income_ratio"],
        scores_by_user["over"]["score_spend_pressure"],
    ) == (1e15, 1)
    assert scores_by_user["under"]["behavioral_stress_score"] == pytest.approx(
        -1e22 / 6
    )
    assert_models_match_reference(
        models, transactions, [user(user_id) for user_id in debits]
    )
    assert models.kpi_summary.first().avg_spend_to_income == pytest.approx(2e301)


def test_income_cv_rounds_half_up_at_boundary(models_of):
    # Incomes of m - d, m, m + d have a coefficient of variation of exactly d / m, here the rounding tie 0.00005.
    # Adding one cent to each income puts it just below the tie.
    incomes = {
        "small": (1999.90, 2000.00, 2000.10),
        "negative": (-1999.90, -2000.00, -2000.10),
        "huge": (6e12 - 3e8, 6e12, 6e12 + 3e8),
        "huge, just short": (6e12 - 3e8 + 0.01, 6e12 + 0.01, 6e12 + 3e8 + 0.01),
    }
    transactions = [
        make_transaction(
            f"{user_id}{month}",
            user_id,
            f"2024-0{month}-01",
            "transfer_in",
            amount,
            "credit",
        )
        for user_id, amounts in incomes.items()
        for month, amount in enumerate(amounts, 1)
    ]
    march_df = models_of(transactions).income_signals.filter("month(txn_month) = 3")
    assert dict(march_df.select("user_id", "income_cv").collect()) == {
        "small": 0.0001,
        "negative": -0.0001,
        "huge": 0.0001,
        "huge, just short": 0.0,
    }


def test_mean_exposure_rounds_half_up(models_of):
    # Three exposures of 1/3 and one of 0.002 average exactly 0.2505, a rounding tie.
    transactions = [
        make_transaction(f"a{n}", f"u{n}", "2024-01-01", "gambling", 1)
        for n in range(4)
    ]
    transactions += [
        make_transaction(f"b{n}", f"u{n}", "2024-01-01", "rent", rent)
        for n, rent in enumerate([14, 14, 14, 2499])
    ]
    assert (
        reports.cohort_components(models_of(transactions).stress_scores)
        .first()
        .high_risk_exposure
        == 0.251
    )


def test_results_are_independent_of_partitioning(odd_models, settings):
    expected = collect_rows_by_key(
        "user_id", odd_models.user_risk_profile
    ), collect_rows(odd_models.kpi_summary)
    settings(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    repartitioned = Models(odd_models.transactions.repartition(11), odd_models.users)
    assert (
        collect_rows_by_key("user_id", repartitioned.user_risk_profile),
        collect_rows(repartitioned.kpi_summary),
    ) == expected
