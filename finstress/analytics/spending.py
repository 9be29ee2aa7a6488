"""Spending patterns that the monthly score does not capture.

Transactions are pre-aggregated per user before joining to users, scores and periods, so joins and distinct
counts process one row instead of potentially millions for a pooled account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from finstress.cluster.ranking import get_top_rows_per_group
from finstress.functions.formulas import with_columns, named, project
from finstress.functions.money import Money
from finstress.operators.cashflow import USER_MONTH
from finstress.operators.periods import tag_stress_periods
from finstress.operators.scores import HAS_MONTH, IS_AT_RISK, score_transactions
from finstress.operators.staging import (
    AMOUNT,
    HAS_AMOUNT,
    IS_CREDIT,
    IS_DATED,
    IS_DEBIT,
    IS_HIGH_RISK,
    IS_PAYDAY_LOAN,
    annotate_transactions,
    join_users,
)
from finstress.rules import BILL_CATEGORIES

_AMOUNT_TOTAL = AMOUNT.total.columns("amount")


def _aggregate_totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*named(txn_count="count(*)", **_AMOUNT_TOTAL))


def _aggregate_across_users(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(
        *named(
            txn_count="sum(txn_count)",
            user_count="count(DISTINCT user_id)",
            **_AMOUNT_TOTAL,
        )
    )


def _get_dated_debits(transactions: DataFrame) -> DataFrame:
    return annotate_transactions(transactions.filter(f"{IS_DATED} AND {IS_DEBIT}"))


def compute_weekly_cohort_cashflow(
    transactions: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute income, spend, high-risk spend and the week-over-week spend change per cohort and week."""
    metric_conditions = {
        "weekly_income": IS_CREDIT,
        "weekly_spend": IS_DEBIT,
        "high_risk_spend": IS_HIGH_RISK,
    }
    aggs = {"txn_count": "count(*)"}
    for name, condition in metric_conditions.items():
        aggs |= AMOUNT.each(f"if({condition}, {{}}, NULL)").total.columns(name)
    user_weeks = (
        annotate_transactions(transactions.filter(IS_DATED))
        .groupBy("user_id", "txn_week")
        .agg(*named(**aggs))
    )
    cohort_weeks = (
        join_users(user_weeks, users, "cohort")
        .groupBy("cohort", "txn_week")
        .agg(*named(active_users="count(*)", **{name: f"sum({name})" for name in aggs}))
    )
    previous_week_spec = "PARTITION BY cohort ORDER BY unix_date(txn_week) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    spend = Money.named("weekly_spend")
    return project(
        cohort_weeks,
        *("cohort", "txn_week", "active_users", "txn_count"),
        **{name: Money.named(name).dollars for name in metric_conditions},
        spend_wow_delta=spend.minus(
            spend.each(f"max({{}}) OVER ({previous_week_spec})")
        ).dollars,
    )


def compute_category_mix_by_band(
    transactions: DataFrame, scores: DataFrame
) -> DataFrame:
    """Compute spend per stress band, category and channel, with its share of the band's total spend."""
    dimensions = ("category", "channel")
    totals_with_band = _aggregate_totals(
        _get_dated_debits(transactions), *USER_MONTH, *dimensions
    ).join(scores.select(*USER_MONTH, "stress_band"), list(USER_MONTH))
    category_mix = _aggregate_across_users(totals_with_band, "stress_band", *dimensions)
    band_total = AMOUNT.each("sum({}) OVER (PARTITION BY stress_band)")
    spend_share = f"try_divide({AMOUNT.dollars}, {band_total.dollars})"
    return with_columns(
        category_mix, spend=AMOUNT.dollars, spend_share=spend_share
    ).drop(*AMOUNT)


def rank_high_risk_merchants(
    transactions: DataFrame, scores: DataFrame, count: int = 20
) -> DataFrame:
    """Return the top merchants in each high-risk category, ranked by spend in at-risk user-months.

    Merchant names are normalized by trimming and lowercasing.
    """
    raw_totals = _aggregate_totals(
        _get_dated_debits(transactions).filter(IS_HIGH_RISK),
        *USER_MONTH,
        "category",
        "merchant_name",
    )
    at_risk_totals = raw_totals.join(
        scores.filter(IS_AT_RISK), list(USER_MONTH), "left_semi"
    )
    normalized_df = with_columns(
        at_risk_totals.filter("trim(merchant_name) <> ''"),
        merchant="lower(trim(merchant_name))",
    )
    merchants = with_columns(
        _aggregate_across_users(normalized_df, "category", "merchant"),
        spend=f"coalesce({AMOUNT.dollars}, 0)",
    )
    return get_top_rows_per_group(
        merchants, ["category"], [desc("spend"), "merchant"], count, "merchant_rank"
    ).select(
        "category", "merchant_rank", "merchant", "spend", "txn_count", "user_count"
    )


def find_payday_loan_chains(
    transactions: DataFrame, users: DataFrame, max_gap_days: int = 30
) -> DataFrame:
    """Sessionize each user's payday loans into chains of two or more, with gaps of at most ``max_gap_days``."""
    loans = annotate_transactions(
        transactions.filter(f"{IS_DATED} AND {IS_PAYDAY_LOAN}")
    )
    window_spec = "PARTITION BY user_id ORDER BY transaction_date"
    daily_df = join_users(
        _aggregate_totals(loans, "user_id", "transaction_date"), users
    )
    daily_df = with_columns(
        daily_df,
        gap=f"datediff(transaction_date, lag(transaction_date) OVER ({window_spec}))",
    )
    daily_df = with_columns(
        daily_df,
        chain=f"count_if(gap > {max_gap_days}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)",
    )
    chain_aggs = {
        "first_date": "min(transaction_date)",
        "last_date": "max(transaction_date)",
        "loan_count": "sum(txn_count)",
        "total_amount": AMOUNT.total.dollars,
    }
    return (
        daily_df.groupBy("user_id", "chain")
        .agg(*named(**chain_aggs))
        .filter("loan_count > 1")
        .drop("chain")
    )


def find_missed_bills(
    transactions: DataFrame, users: DataFrame, lookback_months: int = 3
) -> DataFrame:
    """Find active months missing a bill that the user paid in each of the previous ``lookback_months`` calendar months.

    A missed rent payment lowers spend and therefore the score, so the score can miss this sign of stress. Monthly
    bill totals are computed in the scoring scan, so no extra scan is needed.
    """
    bill_aggs = {
        name: AMOUNT.each(
            f"if({IS_DEBIT} AND category = '{name}', {{}}, NULL)"
        ).total.dollars
        for name in BILL_CATEGORIES
    }
    lookback_window = f"""OVER (PARTITION BY user_id ORDER BY year(txn_month) * 12 + month(txn_month)
                       RANGE BETWEEN {lookback_months} PRECEDING AND 1 PRECEDING)"""
    baseline_exprs = {
        f"usual_{name}": f"if(count_if({name} > 0) {lookback_window} = {lookback_months}, avg({name}) {lookback_window}, NULL)"
        for name in bill_aggs
    }
    stack_args = ", ".join(f"'{name}', {name}, usual_{name}" for name in bill_aggs)
    return (
        with_columns(
            score_transactions(transactions, users, **bill_aggs).filter(HAS_MONTH),
            **baseline_exprs,
        )
        .selectExpr(
            "*",
            f"stack({len(bill_aggs)}, {stack_args}) AS (category, paid, usual_amount)",
        )
        .filter("usual_amount IS NOT NULL AND coalesce(paid, 0) <= 0")
        .select(
            *USER_MONTH,
            "category",
            "usual_amount",
            "behavioral_stress_score",
            "stress_band",
        )
    )


def find_velocity_peaks(velocity: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each user-month's peak spend acceleration and stress score, breaking ties by earliest transaction."""
    sort_order = [desc("spend_acceleration_7d"), "transaction_date", "transaction_id"]
    valid_df = velocity.filter(f"{IS_DATED} AND spend_acceleration_7d IS NOT NULL")
    peaks = get_top_rows_per_group(valid_df, USER_MONTH, sort_order, 1, "place").select(
        *USER_MONTH,
        "transaction_id",
        "transaction_date",
        "rolling_7d_spend",
        "spend_acceleration_7d",
    )
    return peaks.join(
        scores.select(*USER_MONTH, "behavioral_stress_score", "stress_band"),
        list(USER_MONTH),
    )


def compute_stress_period_spend_lift(
    transactions: DataFrame, users: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compare the mean purchase amount inside and outside recorded stress periods, per cohort and category."""
    purchases = _get_dated_debits(tag_stress_periods(transactions, periods)).filter(
        HAS_AMOUNT
    )
    segments = {"inside": "in_period", "outside": "NOT in_period"}
    counts = {
        segment: f"sum(if({condition}, txn_count, 0))"
        for segment, condition in segments.items()
    }
    spend = {
        segment: AMOUNT.each(f"if({condition}, {{}}, 0)").total.dollars
        for segment, condition in segments.items()
    }
    means = {
        segment: f"try_divide({spend[segment]}, {counts[segment]})"
        for segment in segments
    }
    comparison_df = (
        join_users(
            _aggregate_totals(purchases, "user_id", "category", "in_period"),
            users,
            "cohort",
        )
        .groupBy("cohort", "category")
        .agg(
            *named(
                inside_count=counts["inside"],
                outside_count=counts["outside"],
                inside_avg=means["inside"],
                outside_avg=means["outside"],
            )
        )
    )
    return with_columns(comparison_df, lift="try_divide(inside_avg, outside_avg)")
