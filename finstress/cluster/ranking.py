"""Distributed ranking that avoids processing an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from finstress.cluster.scratch import checkpoint


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Return rows sorted by ``order_by``, which must be a total order, with a 1-based row number as the first column.

    Spark numbers each range partition independently; per-partition counts give the global offsets. Checkpointing
    fixes the partition boundaries, which are sampled and would change on recomputation.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).select(
            "*",
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    next_row_number = 1
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - min_id
        next_row_number += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return sorted_df.select(
        expr(f"_serial + {offset_expr}").alias(rank_col), *df.columns
    )


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows with their rank as the first column. Each task keeps only its local top rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return (
        df.orderBy(*order_by)
        .limit(max(limit, 0))
        .select(row_number.alias(rank_col), "*")
    )


def get_top_rows_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with their rank within the group.

    For small limits, Spark applies a window group limit before the shuffle. Larger limits do not get that
    optimization, so they use a single global sort instead.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
        return ranked_df.filter(col(rank_col) <= limit)
    numbered_df = add_row_numbers(df, [*group_cols, *order_by], "_place").withColumn(
        "_group", struct(*group_cols)
    )
    group_starts_df = numbered_df.groupBy("_group").agg(F.min("_place").alias("_start"))
    return (
        numbered_df.join(group_starts_df, "_group")
        .filter(f"_place - _start < {limit}")
        .select(*df.columns, expr("int(_place - _start + 1)").alias(rank_col))
    )
