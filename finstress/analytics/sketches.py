"""Approximate aggregations using fixed-size sketches, for datasets too large to profile exactly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from finstress.functions.formulas import with_columns, named
from finstress.operators.cashflow import USER_MONTH
from finstress.operators.marts import COHORT_MONTH
from finstress.operators.staging import (
    IS_DATED,
    IS_DEBIT,
    IS_PAYDAY_LOAN,
    annotate_transactions,
    join_users,
    stage_transactions,
)

# The relative rank error of quantile estimates is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000

# 2^14 HyperLogLog registers: 8 KiB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14

# With this many counters, the frequent-items sketch's count error is under 0.05% of the total row count.
_MAX_TRACKED_ITEMS = 10_000
_SKETCH_GROUPS = 256
_HEAVY_HITTER_THRESHOLD = 0.0095


def approx_cohort_percentiles(scores: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile of the score per cohort and month."""
    quantiles = {"stress_p50": 0.5, "stress_p90": 0.9}
    return _approx_quantiles(
        scores, COHORT_MONTH, "behavioral_stress_score", "active_users", quantiles
    )


def approx_amount_quantiles(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 purchase amounts per cohort and category."""
    purchases = stage_transactions(transactions, users).filter(
        f"{IS_DEBIT} AND abs(amount) < double('inf')"
    )
    quantiles = {"amount_p50": 0.5, "amount_p90": 0.9, "amount_p99": 0.99}
    return _approx_quantiles(
        purchases, ("cohort", "category"), "amount", "txn_count", quantiles
    )


def _approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    estimates = percentile_approx(
        value_col, list(quantiles.values()), _PERCENTILE_ACCURACY
    ).alias("estimates")
    summary_df = df.groupBy(*group_cols).agg(count("*").alias(count_col), estimates)
    return summary_df.select(
        *group_cols,
        count_col,
        *named(**{name: f"estimates[{i}]" for i, name in enumerate(quantiles)}),
    )


def build_activity_sketches(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of active users and payday borrowers per cohort and month."""
    user_months = (
        annotate_transactions(transactions.filter(IS_DATED))
        .groupBy(*USER_MONTH)
        .agg(*named(borrowed=f"bool_or({IS_PAYDAY_LOAN})"))
    )
    # Hash the ids first because the sketch ignores empty strings.
    return (
        join_users(user_months, users, "cohort")
        .groupBy(*COHORT_MONTH)
        .agg(
            *named(
                active=f"hll_sketch_agg(xxhash64(user_id), {_REGISTER_BITS})",
                borrowers=f"hll_sketch_agg(if(borrowed, xxhash64(user_id), NULL), {_REGISTER_BITS})",
            )
        )
    )


def estimate_trailing_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users over the trailing 1, 3 and 12 calendar months from ``build_activity_sketches`` output."""

    def estimate_distinct(sketch_col: str, months: int) -> str:
        return f"hll_sketch_estimate(hll_union_agg(if(months_ago < {months}, {sketch_col}, NULL)))"

    exploded_df = with_columns(sketches, months_ago="explode(sequence(0, 11))")
    return (
        with_columns(exploded_df, txn_month="add_months(txn_month, months_ago)")
        .groupBy(*COHORT_MONTH)
        .agg(
            *named(
                users_1m=estimate_distinct("active", 1),
                users_3m=estimate_distinct("active", 3),
                users_12m=estimate_distinct("active", 12),
                payday_users_12m=estimate_distinct("borrowers", 12),
                is_active="min(months_ago) = 0",
            )
        )
        .filter("is_active")
        .drop("is_active")
    )


def find_heavy_hitters(
    transactions: DataFrame, columns: Sequence[str] = ("user_id", "merchant_name")
) -> DataFrame:
    """Find values that occur in about 1% or more of all rows, such as pooled accounts and dominant merchants.

    Input partitions are sketched in groups and the per-group counts are summed, so no single task has to
    merge the sketches from the whole cluster.
    """
    top_k_entries = ", ".join(
        f"'{name}', approx_top_k({name}, {_MAX_TRACKED_ITEMS}, {_MAX_TRACKED_ITEMS})"
        for name in columns
    )
    total_rows = transactions.agg(count("*")).scalar()
    return (
        transactions.select(
            *columns, *named(sketch_group=f"spark_partition_id() % {_SKETCH_GROUPS}")
        )
        .groupBy("sketch_group")
        .agg(*named(found=f"map({top_k_entries})"))
        .selectExpr("explode(found) AS (column_name, frequent)")
        .selectExpr("column_name", "inline(frequent) AS (column_value, est_count)")
        .filter("column_value IS NOT NULL")
        .groupBy("column_name", "column_value")
        .agg(*named(est_count="sum(est_count)"))
        .filter(col("est_count") >= total_rows * _HEAVY_HITTER_THRESHOLD)
    )
