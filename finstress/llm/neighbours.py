"""Approximate nearest neighbour search by inner product, merging results from one small-world graph per shard."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from finstress.cluster.scratch import ScratchSpace
from finstress.llm import small_world
from finstress.llm.ragged import lengths_to_offsets, to_list_array, concat_ranges
from finstress.llm.vectors import (
    QUERY_BLOCK_ROWS,
    as_matrix,
    select_top_k_per_query,
    group_round_robin,
    filter_finite_vectors,
    search_shards,
)
from finstress.llm.workers import prepare_workers

_INDEX_SCHEMA = "shard int, links int, vectors array<double>, ids array<bigint>, id_bounds array<bigint>, layers array<array<int>>"
_IS_NONZERO = "exists(embedding, x -> x <> 0)"
_QUERY_BATCH_SIZE = 512


def build_graph_index(
    vectors: DataFrame, links: int = 24, shard_rows: int = 16_384, min_shards: int = 4
) -> DataFrame:
    """Index each ``embedding`` by ``vec_id``. Returns one row per shard, which can be saved like any other table.

    Rows are hash-partitioned by id into shards of about ``shard_rows``, which spreads duplicate vectors across shards.
    Within a shard, identical vectors share one node that holds all their ``ids``. ``layers`` holds one flattened
    adjacency array per layer.

    Rows are skipped if the id is null or the vector is null, zero, or has a null or non-finite component. Duplicate
    ids are indexed once. Shorter vectors are zero-padded. Other columns are ignored.
    """
    if links < 2:
        raise ValueError("a node needs at least 2 links")
    spark = vectors.sparkSession
    prepare_workers(spark)
    n_shards = max(-(-vectors.count() // shard_rows), min_shards)

    def build_shard_index(shard: pa.Table) -> pa.Table:
        unique_vectors, row_to_node = np.unique(
            as_matrix(shard["embedding"].combine_chunks()), axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        nodes = unique_vectors[order]
        row_to_node = np.argsort(order)[row_to_node.ravel()]
        ids = shard["vec_id"].to_numpy()
        layers = small_world.build_layers(_scale_to_float32(nodes), links)
        flat_layers = to_list_array(
            np.concatenate(layers, axis=None),
            lengths_to_offsets([layer.size for layer in layers]),
        )
        list_columns = {
            "vectors": nodes.ravel(),
            "ids": ids[np.lexsort((ids, row_to_node))],
            "id_bounds": lengths_to_offsets(np.bincount(row_to_node)),
            "layers": flat_layers,
        }
        row = {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in list_columns.items()
        }
        return pa.table(
            {"shard": shard["shard"][:1], "links": pa.array([links], pa.int32()), **row}
        )

    sharded = filter_finite_vectors(vectors, _IS_NONZERO).withColumn(
        "shard", expr(f"int(pmod(xxhash64(vec_id), {n_shards}))")
    )
    return ScratchSpace(spark, "graph-index").keep(
        group_round_robin(sharded, "shard", n_shards).applyInArrow(
            build_shard_index, _INDEX_SCHEMA
        )
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 128,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank`` (1-based), ``vec_id`` and the exact ``score``.

    ``queries`` must have ``vec_id`` and ``embedding`` and is filtered like the indexed rows. The row with the query's
    own id is excluded, and if fewer than ``k`` rows remain, all are returned. Ties are broken by the smaller id. A
    wider ``beam`` improves recall at the cost of run time. Returns no rows if ``index`` or ``queries`` is empty.
    """
    search_fn = partial(_search_shard, k=k, beam=max(beam, k + 1))
    return search_shards(
        index,
        filter_finite_vectors(queries, _IS_NONZERO),
        k,
        search_fn,
        "double",
        block_rows,
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, results: DataFrame, k: int
) -> float:
    """Compute recall@k of ``results`` against a brute-force search of every shard."""
    search_fn = partial(_search_shard, k=k, beam=None)
    ground_truth = search_shards(
        index,
        filter_finite_vectors(queries, _IS_NONZERO),
        k,
        search_fn,
        "double",
        QUERY_BLOCK_ROWS,
    )
    hits = ground_truth.join(
        results.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _search_shard(
    shard: dict[str, pa.Scalar],
    query_ids: np.ndarray,
    query_vectors: pa.Array,
    k: int,
    beam: int | None,
) -> tuple[np.ndarray, ...]:
    """Search the graph in float32, or by brute force if ``beam`` is None, then rescore the candidates exactly."""
    ids = shard["ids"].values.to_numpy()
    id_offsets = shard["id_bounds"].values.to_numpy()
    vectors = shard["vectors"].values.to_numpy().reshape(len(id_offsets) - 1, -1)
    layers = [
        flat_layer.values.to_numpy().reshape(
            -1, small_world.layer_degree(shard["links"].as_py(), level)
        )
        for level, flat_layer in enumerate(shard["layers"].values)
    ]
    scaled_vectors = _scale_to_float32(vectors)
    hits = []
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        queries = as_matrix(query_vectors[batch], vectors.shape[1])
        if beam:
            nodes = small_world.search_layers(
                scaled_vectors, layers, _scale_to_float32(queries, axis=1), beam
            )
        else:
            nodes = np.argsort(-queries @ vectors.T, axis=1)[:, : 2 * k + 1]
        scores = np.column_stack(
            [(vectors[column] * queries).sum(axis=1) for column in nodes.T]
        ).ravel()
        # Identical vectors have the same score, so only a node's smallest ids can reach the top k.
        id_counts = np.minimum(np.diff(id_offsets)[nodes.ravel()], k + 1)
        repeated_query_ids = np.repeat(
            np.repeat(query_ids[batch], nodes.shape[1]), id_counts
        )
        candidate_ids = ids[concat_ranges(id_offsets[nodes.ravel()], id_counts)]
        candidates = [
            values[repeated_query_ids != candidate_ids]
            for values in (
                repeated_query_ids,
                candidate_ids,
                np.repeat(scores, id_counts),
            )
        ]
        top_k_indices, _ = select_top_k_per_query(*candidates, k)
        hits.append([values[top_k_indices] for values in candidates])
    return tuple(map(np.concatenate, zip(*hits)))


def _scale_to_float32(matrix: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale values to [-1, 1] and cast to float32. Scaling prevents overflow in products and preserves rankings."""
    max_abs = np.abs(matrix).max(axis=axis, keepdims=True)
    return (matrix / np.where(max_abs > 0, max_abs, 1)).astype(np.float32)
