"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each dimension maps to two terms, one per sign. Documents are split into blocks of consecutive ids. Each block
stores the maximum weight of every term and a forward index of its documents' weights. For a given query, the
summed term maxima are an upper bound on every score in the block. Blocks are scored in descending order of upper
bound, and the search stops at the first bound below the current k-th best score. Pruning efficiency depends on
how similar documents with adjacent ids are, but the result does not.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from finstress.cluster.ranking import add_row_numbers
from finstress.cluster.scratch import ScratchSpace
from finstress.llm.ragged import matrix_to_list_array
from finstress.llm.vectors import (
    QUERY_BLOCK_ROWS,
    as_matrix,
    select_top_k_per_query,
    filter_finite_vectors,
    search_shards,
)
from finstress.llm.workers import prepare_workers

# Weights are integers stored as doubles, which can represent the floor of any double exactly.
_INDEX_SCHEMA = "shard int, scale int, block_docs int, ids array<bigint>, forward array<double>, maxima array<double>"
_MAX_SCORE = 2**63 - 1
_QUERY_BATCH_SIZE = 1024


def build_block_index(
    vectors: DataFrame, scale: int = 256, block_docs: int = 32, shard_rows: int = 16_384
) -> DataFrame:
    """Build a block-max index over ``embedding``, with one row per shard of ``shard_rows`` consecutive ids.

    Each component x is quantised to floor(scale * x). Rows with a null ``vec_id``, a null vector, or a null or
    non-finite component are dropped. Ids are deduplicated, shorter vectors are zero-padded, and other columns
    are ignored.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        forward = _quantise(table["embedding"].combine_chunks(), scale)
        maxima = np.maximum.reduceat(
            np.hstack((forward, -forward)), np.arange(0, len(table), block_docs)
        )
        array_cols = {
            "ids": table["vec_id"].to_numpy(),
            "forward": forward,
            "maxima": maxima,
        }
        return pa.table(
            {
                "shard": table["shard"][:1],
                "scale": pa.array([scale], pa.int32()),
                "block_docs": pa.array([block_docs], pa.int32()),
                **{
                    name: matrix_to_list_array(values.reshape(1, -1))
                    for name, values in array_cols.items()
                },
            }
        )

    return ScratchSpace(spark, "block-index").keep(
        add_row_numbers(filter_finite_vectors(vectors), ["vec_id"], "place")
        .withColumn("shard", expr(f"int((place - 1) div {shard_rows})"))
        .groupBy("shard")
        .applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = QUERY_BLOCK_ROWS
) -> DataFrame:
    """Return the exact top ``k`` matches for each query by inner product.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. ``queries`` must have
    ``vec_id`` and ``embedding``, and is cleaned and quantised like the indexed rows. Self-matches (same id) are
    excluded, all candidates are returned if there are fewer than ``k``, and ties go to the smaller id. Scores that
    overflow 64 bits are clamped to +/-(2^63 - 1). The result is empty if ``index`` or ``queries`` is empty.
    """
    return search_shards(
        index,
        filter_finite_vectors(queries),
        k,
        partial(_search_shard, k=k),
        "bigint",
        block_rows,
    )


class BlockSearch:
    """Block-max search over a single shard. ``scored_blocks`` counts the (query, block) pairs scored."""

    def __init__(
        self, ids: np.ndarray, forward: np.ndarray, maxima: np.ndarray, block_docs: int
    ):
        self._ids = ids
        self._forward = forward
        self._maxima = maxima
        self._block_docs = block_docs
        self.scored_blocks = 0

    def run(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, document ids and scores of each query's top ``k`` hits.

        Queries are processed together in rounds of increasing size, so a block is scored for many queries at once.
        """
        upper_bounds = _inner_products(
            np.maximum(np.hstack((queries, -queries)), 0), self._maxima
        )
        ranked_blocks = np.argsort(-upper_bounds, axis=1, kind="stable")
        thresholds = np.full(len(queries), -_MAX_SCORE)
        top_k, offset = [np.zeros(0, np.int64)] * 3, 0
        while True:
            candidates = ranked_blocks[:, offset : 2 * offset + 1]
            query_idx, pos = np.nonzero(
                np.take_along_axis(upper_bounds, candidates, axis=1)
                >= thresholds[:, None]
            )
            if not len(query_idx):
                return query_ids[top_k[0]], top_k[1], top_k[2]
            self.scored_blocks += len(query_idx)
            block_order = np.argsort(candidates[query_idx, pos], kind="stable")
            blocks, group_starts = np.unique(
                candidates[query_idx, pos][block_order], return_index=True
            )
            hits = [top_k]
            for block, rows in zip(
                blocks.tolist(), np.split(query_idx[block_order], group_starts[1:])
            ):
                hits.append(
                    self._score_block(
                        block, rows, query_ids[rows], queries[rows], thresholds[rows]
                    )
                )
            hits = [np.concatenate(column) for column in zip(*hits)]
            top_idx, ranks = select_top_k_per_query(*hits, k)
            top_k = [column[top_idx] for column in hits]
            offset = 2 * offset + 1
            thresholds[top_k[0][ranks == k - 1]] = top_k[2][ranks == k - 1]

    def _score_block(
        self,
        block: int,
        rows: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
    ) -> list[np.ndarray]:
        doc_slice = slice(block * self._block_docs, (block + 1) * self._block_docs)
        scores = _inner_products(queries, self._forward[doc_slice])
        ids = self._ids[doc_slice]
        query_idx, doc_idx = np.nonzero(
            (scores >= thresholds[:, None]) & (ids != query_ids[:, None])
        )
        return [rows[query_idx], ids[doc_idx], scores[query_idx, doc_idx]]


def _search_shard(
    shard: dict[str, pa.Scalar], query_ids: np.ndarray, query_vectors: pa.Array, k: int
) -> tuple[np.ndarray, ...]:
    ids = shard["ids"].values.to_numpy()
    forward = shard["forward"].values.to_numpy().reshape(len(ids), -1)
    maxima = shard["maxima"].values.to_numpy().reshape(-1, 2 * forward.shape[1])
    queries = _quantise(query_vectors, shard["scale"].as_py(), forward.shape[1])
    # Integer arithmetic in doubles is exact only up to 2^53. Beyond that, fall back to Python integers.
    if (
        int(np.abs(forward).max()) * int(np.abs(queries).max()) * forward.shape[1]
        >= 2**53
    ):
        forward, maxima, queries = map(
            np.frompyfunc(int, 1, 1), (forward, maxima, queries)
        )
    search = BlockSearch(ids, forward, maxima, shard["block_docs"].as_py())
    batches = (
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE)
    )
    return tuple(
        map(
            np.concatenate,
            zip(
                *(search.run(query_ids[batch], queries[batch], k) for batch in batches)
            ),
        )
    )


def _quantise(vectors: pa.Array, scale: int, width: int | None = None) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.nan_to_num(np.floor(scale * as_matrix(vectors, width)))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    products = queries @ vectors.T
    return (
        products.clip(-_MAX_SCORE, _MAX_SCORE) if products.dtype == object else products
    ).astype(np.int64)
