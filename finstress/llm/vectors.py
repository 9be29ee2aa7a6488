"""Shared vector search utilities: input cleaning, query fan-out to shards and top-k merging."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from finstress.cluster.scratch import ScratchSpace
from finstress.cluster.skew import get_shuffle_partitions
from finstress.llm.workers import prepare_workers

# A task holds one shard and about this many queries.
QUERY_BLOCK_ROWS = 16_384

# Takes a shard's row, query ids and query vectors. Returns the query id, vec_id and score of the shard's top hits.
ShardSearch = Callable[
    [dict[str, pa.Scalar], np.ndarray, pa.Array],
    tuple[np.ndarray, np.ndarray, np.ndarray],
]


def filter_finite_vectors(df: DataFrame, condition: str = "true") -> DataFrame:
    """Return ``vec_id`` and ``embedding`` (as doubles) for rows with a non-null id and only finite components.

    Duplicate ids are resolved by keeping the lexicographically largest vector.
    """
    has_invalid_component = (
        "exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))"
    )
    return (
        df.filter(f"vec_id IS NOT NULL AND NOT {has_invalid_component} AND {condition}")
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").cast("array<double>").alias("embedding"))
    )


def as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` (default: the longest vector's length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    padded_width = max(int(lengths.max(initial=1)), width or 1)
    matrix = np.zeros((len(vectors), padded_width))
    matrix[np.arange(padded_width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ascontiguousarray(matrix[:, :width])


def select_top_k_per_query(
    query_ids: np.ndarray, hit_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and zero-based ranks of each query's top ``k`` hits, by descending score then ascending id."""
    order = np.lexsort((hit_ids, -scores, query_ids))
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return order[ranks < k], ranks[ranks < k]


def group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by a column of ids from 0 to ``n_groups - 1``, assigning the groups to partitions round-robin.

    The groups are small but compute-heavy, so this avoids both partition coalescing and hash collisions.
    """
    return df.repartitionById(
        min(n_groups, get_shuffle_partitions(df.sparkSession)), group_col
    ).groupBy(group_col)


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    search_fn: ShardSearch,
    score_type: str,
    block_rows: int,
) -> DataFrame:
    """Run each query block against each zero-based ``shard``; return ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Nothing is broadcast. Each shard is replicated once per block, and only ``k`` hits per query and shard are merged.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = index.sparkSession
    prepare_workers(spark)
    queries = ScratchSpace(spark, "queries").keep(queries)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    n_blocks = min(queries.count() // block_rows + 1, (2**31 - 1) // n_shards)

    def search_cell(shards: pa.Table, query_block: pa.Table) -> pa.Table:
        hits = [
            np.zeros(0, dtype)
            for dtype in (
                np.int64,
                np.int64,
                float if score_type == "double" else np.int64,
            )
        ]
        for row_index in range(len(shards) if len(query_block) else 0):
            shard = {name: shards[name][row_index] for name in shards.column_names}
            shard_hits = search_fn(
                shard,
                query_block["vec_id"].to_numpy(),
                query_block["embedding"].combine_chunks(),
            )
            hits = [np.concatenate(pair) for pair in zip(hits, shard_hits)]
        return pa.table(hits, ["query_id", "vec_id", "score"])

    def group_by_cell(df: DataFrame, shard_expr: str, block_expr: str) -> GroupedData:
        assigned = df.withColumns(
            {"shard": expr(shard_expr), "block": expr(block_expr)}
        )
        return group_round_robin(
            assigned.withColumn("cell", expr(f"shard * {n_blocks} + block")),
            "cell",
            n_shards * n_blocks,
        )

    all_shards_expr, all_blocks_expr = (
        f"explode(sequence(0, {count - 1}))" for count in (n_shards, n_blocks)
    )
    hits = (
        group_by_cell(index, "shard", all_blocks_expr)
        .cogroup(
            group_by_cell(
                queries, all_shards_expr, f"int(pmod(xxhash64(vec_id), {n_blocks}))"
            )
        )
        .applyInArrow(
            search_cell, f"query_id bigint, vec_id bigint, score {score_type}"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
