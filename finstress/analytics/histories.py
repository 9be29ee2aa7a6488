"""Monthly stress and income histories per user.

All functions operate on one row per user and month and reuse the partitioning from scoring. They add no
shuffle, and each user's window is bounded by the number of calendar months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from finstress import rules
from finstress.functions import exact, scoring
from finstress.functions.formulas import with_columns, month_diff, named, project
from finstress.functions.money import Money
from finstress.operators.cashflow import USER_MONTH
from finstress.operators.scores import (
    HAS_MONTH,
    IS_AT_RISK,
    NEXT_ACTIVE_MONTH,
    SCORE_POINTS,
    latest_user_month,
    score_cashflow,
)
from finstress.operators.signals import USER_WINDOW_SPEC, CUMULATIVE_WINDOW
from finstress.operators.staging import join_users

# The EWMA scales scores by powers of two. The exponent resets after this many months to avoid overflowing a double.
_SMOOTHING_CHUNK_SIZE = 900


def build_profile_history(scores: DataFrame, *extra_columns: str) -> DataFrame:
    """Build each user's point-in-time risk profile as of the end of every active month."""
    cumulative_df = project(
        scores.filter(HAS_MONTH),
        *USER_MONTH,
        "cohort",
        *extra_columns,
        current_stress_score="behavioral_stress_score",
        current_stress_band="stress_band",
        active_months=f"count(*) {CUMULATIVE_WINDOW}",
        lifetime_avg_stress=exact.mean(
            f"sum({SCORE_POINTS}) {CUMULATIVE_WINDOW}", f"count(*) {CUMULATIVE_WINDOW}"
        ),
        peak_stress_score=f"max(behavioral_stress_score) {CUMULATIVE_WINDOW}",
        high_stress_months=f"count_if({IS_AT_RISK}) {CUMULATIVE_WINDOW}",
        total_payday_loans=f"sum(payday_loan_count) {CUMULATIVE_WINDOW}",
    )
    return with_columns(cumulative_df, **scoring.PRIORITY_MEASURES)


def find_stress_episodes(scores: DataFrame) -> DataFrame:
    """Group each user's consecutive active months in HIGH or CRITICAL into episodes, with their recovery month."""
    monthly_df = with_columns(
        scores.filter(HAS_MONTH),
        calm_months=f"count_if(NOT {IS_AT_RISK}) {CUMULATIVE_WINDOW}",
        next_month=NEXT_ACTIVE_MONTH,
    )
    episode_aggs = {
        "start_month": "min(txn_month)",
        "end_month": "max(txn_month)",
        "episode_months": "count(*)",
        "peak_score": "max(behavioral_stress_score)",
        "payday_loans": "sum(payday_loan_count)",
        "recovered_month": "max_by(next_month, txn_month)",
    }
    return (
        monthly_df.filter(IS_AT_RISK)
        .groupBy("user_id", "calm_months")
        .agg(*named(**episode_aggs))
        .drop("calm_months")
    )


def compute_stress_ewma(scores: DataFrame) -> DataFrame:
    """Compute the exponentially weighted moving average (EWMA) of each user's score, with alpha = 0.5.

    Doubling the weight of each successive score turns the recurrence into a running sum.
    """
    monthly_df = with_columns(
        scores.filter(HAS_MONTH), _index=f"row_number() OVER ({USER_WINDOW_SPEC}) - 1"
    )
    monthly_df = with_columns(
        monthly_df,
        _lap=f"_index div {_SMOOTHING_CHUNK_SIZE}",
        _scale=f"pow(2, _index % {_SMOOTHING_CHUNK_SIZE} + 1)",
    )
    chunk_window = "OVER (PARTITION BY user_id, _lap ORDER BY txn_month NULLS LAST ROWS UNBOUNDED PRECEDING)"
    monthly_df = with_columns(
        monthly_df,
        _level=f"sum(behavioral_stress_score * _scale / if(_index = 0, 1, 2)) {chunk_window} / _scale",
    )
    chunk_end_level = f"if((_index + 1) % {_SMOOTHING_CHUNK_SIZE} = 0, _level, NULL)"
    preceding_window_spec = """PARTITION BY user_id ORDER BY _lap, txn_month NULLS LAST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    carryover = f"coalesce(last({chunk_end_level}, true) OVER ({preceding_window_spec}), 0) / _scale"
    return monthly_df.select(
        *USER_MONTH,
        "behavioral_stress_score",
        *named(smoothed_score=f"_level + {carryover}"),
    )


def largest_contributions(scores: DataFrame, count: int = 3) -> DataFrame:
    """Return the top contributors to each at-risk user's current score, breaking ties by component order."""
    latest_scores = with_columns(
        latest_user_month(scores).filter(IS_AT_RISK), **scoring.EXACT_COMPONENTS
    )
    contribution_structs = ", ".join(
        f"struct({scoring.weighted_basis_points({name: weight})} AS points, {-i} AS precedence, '{name}' AS component)"
        for i, (name, weight) in enumerate(rules.STANDARD_WEIGHTS.items())
    )
    top_n_expr = f"posexplode(slice(sort_array(array({contribution_structs}), false), 1, {count})) AS (place, part)"
    top_contributions = latest_scores.selectExpr(
        *USER_MONTH, "behavioral_stress_score", top_n_expr
    )
    return project(
        top_contributions.filter("part.points > 0"),
        "user_id",
        driver_rank="place + 1",
        latest_month="txn_month",
        current_stress_score="behavioral_stress_score",
        component="part.component",
        contribution=exact.from_basis_points("part.points"),
    )


def compute_income_shock_recovery(signals: DataFrame) -> DataFrame:
    """Find the first month after each income shock onset in which income returns to the baseline."""
    # A mean of up to three months is a whole number of sixths of a cent, so the comparison is exact.
    month_struct = """struct(txn_month, monthly_income, income_avg_3m,
                      income_drop_flag = 1 AND consecutive_low_income = 0 AS starts_shock)"""
    is_recovery = """later.txn_month > shock.txn_month
                     AND rint(later.monthly_income * 600) >= rint(shock.income_avg_3m * 600)"""
    income_history = (
        signals.filter(HAS_MONTH)
        .groupBy("user_id", "cohort")
        .agg(*named(months=f"collect_list({month_struct})"))
    )
    shocks = project(
        with_columns(
            income_history, shock="explode(filter(months, month -> month.starts_shock))"
        ),
        "user_id",
        shock_month="shock.txn_month",
        cohort="cohort",
        shock_income="shock.monthly_income",
        baseline_income="shock.income_avg_3m",
        recovery_month=f"array_min(filter(months, later -> {is_recovery}).txn_month)",
    )
    return with_columns(
        shocks, months_to_recover=month_diff("shock_month", "recovery_month")
    )


def compute_declared_income_gap(cashflow: DataFrame, users: DataFrame) -> DataFrame:
    """Compare each user's mean observed income per active month with their declared income."""
    income_aggs = {
        "active_months": "count(*)",
        "months_without_income": "count_if(coalesce(monthly_income, 0) <= 0)",
        "observed_income": f"coalesce({Money.of('monthly_income').total.dollars}, 0) / count(*)",
    }
    user_income = (
        cashflow.filter(HAS_MONTH)
        .groupBy("user_id", "cohort")
        .agg(*named(**income_aggs))
    )
    ratio = "if(declared_income > 0 AND declared_income < double('inf'), observed_income / declared_income, NULL)"
    return join_users(user_income, users, "declared_income").select(
        "user_id", "cohort", "declared_income", *income_aggs, *named(income_ratio=ratio)
    )


def compute_gap_filled_scores(scores: DataFrame) -> DataFrame:
    """Rescore with inactive months filled in and missing income set to zero, keeping the standard score for comparison.

    The standard score skips inactive months and ignores missing income, so it does not detect when income stops.
    """
    gap_months = f"coalesce({month_diff('txn_month', 'next_month')} - 1, 0)"
    monthly_df = with_columns(scores.filter(HAS_MONTH), next_month=NEXT_ACTIVE_MONTH)
    monthly_df = with_columns(monthly_df, offset=f"explode(sequence(0, {gap_months}))")
    spend_cols = ("monthly_spend", "high_risk_spend", "weekend_spend", "atm_spend")
    filled_df = project(
        monthly_df,
        "user_id",
        txn_month="add_months(txn_month, offset)",
        is_filled="offset > 0",
        monthly_income="if(offset > 0, 0, coalesce(monthly_income, 0))",
        payday_loan_count="if(offset > 0, 0, payday_loan_count)",
        standard_score="if(offset > 0, NULL, behavioral_stress_score)",
        **{name: f"if(offset > 0, NULL, {name})" for name in spend_cols},
    )
    return score_cashflow(filled_df).select(
        *USER_MONTH,
        "is_filled",
        "monthly_income",
        "income_drop_flag",
        *named(filled_score="behavioral_stress_score", filled_band="stress_band"),
        "standard_score",
    )
