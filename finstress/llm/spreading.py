"""Joins and prefix sums for skewed data, where one key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, shiftright, struct

from finstress.cluster.skew import join_lookup, get_shuffle_partitions

# Keys with fewer rows than this are not worth salting, regardless of the partition count.
MIN_BLOCK_ROWS = 256

# A table of this many short numeric entries takes tens of megabytes on each executor.
MAX_BROADCAST_ENTRIES = 1_000_000


def broadcast_if_small(table: DataFrame, entries_per_row: str = "1") -> DataFrame:
    """Add a broadcast hint to a materialised lookup table if it is small enough, for joins with full-text rows.

    Spark's broadcast threshold ignores the row width of the other side, so this uses the entry count instead.
    Above ``MAX_BROADCAST_ENTRIES``, the join shuffles both sides once.
    """
    n_entries = table.selectExpr(f"coalesce(sum({entries_per_row}), 0)").first()[0]
    return broadcast(table) if n_entries <= MAX_BROADCAST_ENTRIES else table


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    row_id: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, identified by ``row_id``, to a lookup table with one row per key, salting skewed keys."""
    return join_lookup(
        rows,
        table,
        [key],
        how,
        row_id=f"xxhash64({', '.join(row_id)})",
        block_rows=MIN_BLOCK_ROWS,
    )


def add_prefix_sum(
    rows: DataFrame, group_by: str, order_by: Sequence[str], amount: str, name: str
) -> DataFrame:
    """Add column ``name`` with the exclusive prefix sum of ``amount`` within each group.

    ``group_by``, ``order_by`` and ``amount`` are SQL expressions. The first ``order_by`` term must be a 64-bit hash.
    Its top bits split each group into roughly as many slices as there are shuffle partitions. Tasks process slices,
    and only the slice totals are combined per group.
    Null keys form their own group, and the result does not depend on the number of partitions.
    """
    slice_bits = get_shuffle_partitions(rows.sparkSession).bit_length()
    sliced = rows.select(
        struct("*").alias("row"),
        struct(expr(group_by).alias("value")).alias("group"),
        shiftright(expr(order_by[0]), 64 - slice_bits).alias("slice"),
        struct(*map(expr, order_by)).alias("place"),
        expr(amount).cast("bigint").alias("amount"),
    )
    group_window = Window.partitionBy("group").orderBy("slice")
    slice_window = (
        Window.partitionBy("group", "slice")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slice_offsets = (
        sliced.groupBy("group", "slice")
        .agg(F.sum("amount").alias("total"))
        .select(
            "group",
            "slice",
            (F.sum("total").over(group_window) - col("total")).alias("base"),
        )
    )
    prefix_sum = col("base") + F.sum("amount").over(slice_window) - col("amount")
    return sliced.join(slice_offsets, ["group", "slice"]).select(
        "row.*", prefix_sum.alias(name)
    )
