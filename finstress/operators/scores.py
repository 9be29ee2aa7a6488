"""Monthly stress scores per user."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from finstress import rules
from finstress.functions import exact, scoring
from finstress.functions.formulas import with_columns, project
from finstress.operators.cashflow import compute_exact_cashflow
from finstress.operators.signals import USER_WINDOW_SPEC, income_signals

SCORE_POINTS = exact.to_basis_points("behavioral_stress_score")
IS_AT_RISK = scoring.is_at_risk("stress_band")
HAS_MONTH = "txn_month IS NOT NULL"
NEXT_ACTIVE_MONTH = f"lead(txn_month) OVER ({USER_WINDOW_SPEC})"

# A user's latest row is their most recent month, however old. The undated row is the latest only if it is the sole row.
IS_LATEST_MONTH = f"if({HAS_MONTH}, {NEXT_ACTIVE_MONTH} IS NULL, row_number() OVER ({USER_WINDOW_SPEC}) = 1)"

# The band in the following calendar month; null if the user has no row for that month.
NEXT_MONTH_BAND = f"if({NEXT_ACTIVE_MONTH} = add_months(txn_month, 1), lead(stress_band) OVER ({USER_WINDOW_SPEC}), NULL)"


def stress_scores(
    signals: DataFrame, weights: Mapping[str, int] = rules.STANDARD_WEIGHTS
) -> DataFrame:
    """Add the seven components, the weighted score, and its band and trend to the income signals.

    The trend window reuses the shuffle and sort of the signals' window.
    """
    rows = with_columns(
        with_columns(signals, **scoring.EXACT_COMPONENTS),
        _weighted=scoring.weighted_basis_points(weights),
    )
    # Read the current month's score through the window too, to block predicate pushdown on score or band. A
    # pushed-down filter would inline the whole formula many times and be too large to compile.
    lag_columns = ("_points", "_before", "_two_before")
    rows = with_columns(
        rows,
        **{
            name: f"lag(_weighted, {offset}) OVER ({USER_WINDOW_SPEC})"
            for offset, name in enumerate(lag_columns)
        },
    )
    return project(
        rows,
        *signals.columns,
        **{f"score_{name}": scoring.component_value(name) for name in rules.COMPONENTS},
        behavioral_stress_score=exact.from_basis_points("_points"),
        stress_band=scoring.stress_band(exact.from_basis_points("_points")),
        stress_score_delta=exact.from_basis_points("_points - _before"),
        rolling_3m_avg_stress=exact.mean(
            "_points + coalesce(_before, 0) + coalesce(_two_before, 0)",
            "1 + int(_before IS NOT NULL) + int(_two_before IS NOT NULL)",
        ),
    )


def score_cashflow(cashflow: DataFrame) -> DataFrame:
    """Compute signals and scores from monthly cash flow."""
    return stress_scores(income_signals(cashflow))


def score_transactions(
    transactions: DataFrame, users: DataFrame, **extra_aggregates: str
) -> DataFrame:
    """Compute scores directly from the two source tables, along with any extra monthly aggregates."""
    return score_cashflow(
        compute_exact_cashflow(transactions, users, **extra_aggregates)
    )


def latest_user_month(scores: DataFrame) -> DataFrame:
    """Return the latest score row for each user."""
    return (
        with_columns(scores, _is_latest=IS_LATEST_MONTH)
        .filter("_is_latest")
        .drop("_is_latest")
    )


def labelled_scores(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return dated, labelled scores. ``is_stressed`` is true if any transaction that month has ``is_stress_period`` set."""
    scores = score_transactions(
        transactions, users, is_stressed="bool_or(is_stress_period)"
    )
    return scores.filter(f"{HAS_MONTH} AND is_stressed IS NOT NULL")
