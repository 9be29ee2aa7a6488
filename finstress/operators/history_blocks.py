"""Split long transaction histories into overlapping blocks, so that row windows can run in parallel.

A window partitioned only by user would process a large pooled account in a single task. Block boundaries are
chosen from a sample; any choice of boundaries gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from finstress.cluster.skew import (
    BLOCK_ROWS,
    SAMPLES_PER_BLOCK,
    sample_by_hash,
    get_max_blocks,
    estimate_partition_count,
)
from finstress.functions.formulas import with_columns, named, project

_SORT_KEY = f"struct(coalesce(unix_date(transaction_date), {2**31}) AS day, transaction_id AS id)"
BLOCK_WINDOW_SPEC = (
    "PARTITION BY user_id, block ORDER BY transaction_date NULLS LAST, transaction_id"
)


def split_histories(
    transactions: DataFrame,
    users: DataFrame,
    lead_in: int,
    block_rows: int = BLOCK_ROWS,
    row_count: int | None = None,
) -> DataFrame:
    """Return known users' transactions with ``block`` and ``is_lead_in``, ready for ``BLOCK_WINDOW_SPEC`` windows.

    Long histories are split in transaction order, within a day if necessary. Every block after the first starts
    with an overlap of at least ``lead_in`` preceding rows, so that its own rows have complete window frames. The
    caller drops the overlap rows after applying the window. Short histories stay in a single block.
    """
    if not 0 < lead_in < SAMPLES_PER_BLOCK:
        raise ValueError(f"the lead-in must be from 1 to {SAMPLES_PER_BLOCK - 1} rows")
    boundaries = broadcast(_compute_block_boundaries(transactions, lead_in, block_rows))

    rows = _search_block_boundaries(transactions.join(boundaries, "user_id", "left"))
    rows = project(
        rows, *transactions.columns, _home="_passed div 2", _copied="_passed % 2 = 1"
    )
    rows = with_columns(
        rows, block="explode(if(_copied, array(_home, _home + 1), array(_home)))"
    )
    rows = project(rows, *transactions.columns, "block", is_lead_in="block > _home")

    # Including the block in the join key avoids skew on large accounts and lets the window reuse the join's shuffle.
    # Repartitioning here keeps the caller's derived columns out of that shuffle and bounds the sort size per task.
    block_ids_expr = "explode(sequence(0, coalesce(array_size(_marks), 0) div 2))"
    user_blocks = project(
        users.join(boundaries, "user_id", "left"), "user_id", block=block_ids_expr
    )
    join_keys = ["user_id", "block"]
    num_partitions = estimate_partition_count(transactions, row_count)
    return rows.repartition(num_partitions, *join_keys).join(
        user_blocks.repartition(num_partitions, *join_keys).distinct(), join_keys
    )


def _compute_block_boundaries(
    transactions: DataFrame, lead_in: int, block_rows: int
) -> DataFrame:
    """Return sorted boundaries for each large account, alternating between overlap starts and block starts.

    An overlap spans ``lead_in`` sampled rows, and therefore at least that many rows of the full data.
    """
    sample = sample_by_hash(transactions, "transaction_id", block_rows).select(
        "user_id", *named(_position=_SORT_KEY)
    )
    return (
        with_columns(
            sample, _place="row_number() OVER (PARTITION BY user_id ORDER BY _position)"
        )
        .filter(f"_place % {SAMPLES_PER_BLOCK} IN (0, {SAMPLES_PER_BLOCK - lead_in})")
        .groupBy("user_id")
        .agg(*named(_marks="sort_array(collect_list(_position))"))
    )


def _search_block_boundaries(rows: DataFrame) -> DataFrame:
    """Count the boundaries at or before each row with a binary search, unrolled to allow code generation."""
    rows = with_columns(
        rows, _position=f"if(_marks IS NULL, NULL, {_SORT_KEY})", _passed="0"
    )
    for bit in reversed(range((3 * get_max_blocks(rows.sparkSession)).bit_length())):
        stride = 1 << bit
        rows = with_columns(
            rows,
            _passed=f"_passed + if(get(_marks, _passed + {stride - 1}) <= _position, {stride}, 0)",
        )
    return rows
