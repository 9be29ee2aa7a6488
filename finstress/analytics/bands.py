"""Stress band transitions, forecasts and drift by cohort."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from finstress.functions.formulas import with_columns, named
from finstress.operators.marts import BAND_COUNTS, COHORT_MONTH
from finstress.operators.scores import HAS_MONTH, IS_LATEST_MONTH, NEXT_MONTH_BAND
from finstress.rules import BANDS


def count_band_transitions(scores: DataFrame) -> DataFrame:
    """Count each cohort's band transitions between consecutive calendar months, including self-transitions."""
    transitions = (
        scores.select(
            "cohort", *named(from_band="stress_band", to_band=NEXT_MONTH_BAND)
        )
        .filter("to_band IS NOT NULL")
        .groupBy("cohort", "from_band", "to_band")
        .agg(*named(moves="count(*)"))
    )
    return with_columns(
        transitions,
        probability="moves / sum(moves) OVER (PARTITION BY cohort, from_band)",
    )


def forecast_band_distribution(scores: DataFrame, months: int = 12) -> DataFrame:
    """Forecast each cohort's monthly band distribution with a Markov chain fitted to its observed transitions.

    One pass computes the current distribution and transition counts, so the forecast needs only 20 values per cohort.
    A band with no observed outgoing transitions or self-transitions is treated as an absorbing state.
    """
    band_indices = range(len(BANDS))
    current_shares = [
        f"count_if(is_latest AND stress_band = '{band}') / count_if(is_latest)"
        for band in BANDS
    ]
    transition_counts = {
        f"moves_{i}_{j}": f"count_if(stress_band = '{BANDS[i]}' AND next_band = '{BANDS[j]}')"
        for i in band_indices
        for j in band_indices
    }
    outgoing_totals = [
        " + ".join(f"moves_{i}_{j}" for j in band_indices) for i in band_indices
    ]
    transition_probs = {
        f"chance_{i}_{j}": f"coalesce(try_divide(moves_{i}_{j}, {outgoing_totals[i]}), {int(i == j)})"
        for i in band_indices
        for j in band_indices
    }
    next_shares = _array_expr(
        " + ".join(f"mixes[step][{i}] * chance_{i}_{j}" for i in band_indices)
        for j in band_indices
    )
    forecast = f"aggregate(sequence(0, {months}), array(mix), (mixes, step) -> array_append(mixes, {next_shares}))"
    band_names = _array_expr(f"'{band}'" for band in BANDS)

    cohort_stats = (
        with_columns(scores, is_latest=IS_LATEST_MONTH, next_band=NEXT_MONTH_BAND)
        .groupBy("cohort")
        .agg(*named(mix=_array_expr(current_shares), **transition_counts))
    )
    return (
        with_columns(cohort_stats, **transition_probs)
        .selectExpr(
            "cohort",
            f"posexplode(slice({forecast}, 1, {months + 1})) AS (months_ahead, mix)",
        )
        .selectExpr(
            "cohort",
            "months_ahead",
            f"explode(map_from_arrays({band_names}, mix)) AS (stress_band, expected_share)",
        )
    )


def compute_score_drift(cohort_health: DataFrame) -> DataFrame:
    """Compute the population stability index of each cohort's band distribution against its previous active month.

    Add-one (Laplace) smoothing ensures that no band has a zero share.
    """
    shares = {
        f"share_{band}": f"({count} + 1) / (active_users + {len(BANDS)})"
        for band, count in BAND_COUNTS.items()
    }
    cohort_window = "OVER (PARTITION BY cohort ORDER BY txn_month NULLS LAST)"
    monthly_df = with_columns(cohort_health.filter(HAS_MONTH), **shares)
    monthly_df = with_columns(
        monthly_df,
        **{
            f"previous_{name}": f"lag({name}) {cohort_window}"
            for name in (*shares, "txn_month")
        },
    )
    psi_expr = " + ".join(
        f"({share} - previous_{share}) * ln({share} / previous_{share})"
        for share in shares
    )
    return monthly_df.select(
        *COHORT_MONTH,
        *named(previous_month="previous_txn_month"),
        "active_users",
        *named(stability_index=psi_expr),
    )


def _array_expr(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"
