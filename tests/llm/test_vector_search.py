"""Tests for the graph index and exact block search against brute-force search."""

import math

import numpy as np
import pytest

from finstress.llm import definitions, queries, small_world
from finstress.llm.block_search import BlockSearch, build_block_index, search_top_k
from finstress.llm.neighbours import (
    build_graph_index,
    measure_recall,
    find_nearest_neighbours,
)
from finstress.llm.tables import CORPUS_SCHEMAS
from tests.llm.corpus import (
    row_multiset,
    create_df,
    sql_row_multiset,
    with_clashing_columns,
)
from tests.support import table_rows

VALID_VECTORS = {
    0: [1, 0],
    1: [1, 0],
    2: [1, 0],
    3: [-0.5, 2],
    4: [0.25],
    5: [0.5, 0.5, 8],
    -6: [-(2.0**-20), 0],
}
INVALID_ROWS = [
    (10, None),
    (11, [1, None]),
    (12, [math.nan, 1]),
    (13, [1, -math.inf]),
    (None, [9, 9]),
]
ZERO_VECTORS = {20: [0, 0], 21: []}


def create_embeddings_df(spark, rows):
    return create_df(spark, rows, CORPUS_SCHEMAS["embeddings"])


def make_skewed_vectors(count: int, dim: int) -> np.ndarray:
    """Return random vectors with varying norms; a third are identical and a tenth form a tight cluster."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(count, dim)) * rng.uniform(0.5, 1.5, (count, 1))
    vectors[::3] = vectors[0]
    vectors[1::10] = vectors[1] + 0.01 * vectors[1::10]
    return vectors.astype(np.float32).astype(float)


def brute_force_top_k(scores, ids, query_rows, k):
    for row in query_rows:
        ranked = sorted(
            (-score, vec_id)
            for score, vec_id in zip(scores[row], ids)
            if vec_id != ids[row]
        )
        yield from (
            (ids[row], rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        )


def brute_force_neighbors(vectors, k):
    scores = [
        [sum(x * y for x, y in zip(query, candidate)) for candidate in vectors.values()]
        for query in vectors.values()
    ]
    return list(brute_force_top_k(scores, list(vectors), range(len(vectors)), k))


def test_graph_recall_and_exact_scores(spark, like_a_cluster):
    matrix = make_skewed_vectors(6000, 32)
    embeddings_df = create_embeddings_df(spark, enumerate(matrix.tolist()))
    index = build_graph_index(embeddings_df, shard_rows=1000)
    queries_df = embeddings_df.filter("vec_id < 150")
    assert index.count() == 6 and row_multiset(
        index.selectExpr("explode(ids)")
    ) == row_multiset((n,) for n in range(6000))

    result_df = find_nearest_neighbours(index, queries_df, k=20, block_rows=50)
    rows = sorted(result_df.collect())
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in range(150) for rank in range(1, 21)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    scores = (matrix[:150, None] * matrix).sum(axis=2)
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], rel=1e-14)
        for row in rows
    )
    ground_truth = {
        (hit[0], hit[2])
        for hit in brute_force_top_k(scores, range(6000), range(150), 20)
    }
    recall = np.mean([(row.query_id, row.vec_id) in ground_truth for row in rows])
    assert recall >= 0.97 and measure_recall(
        index, queries_df, result_df, 20
    ) == pytest.approx(recall)


def test_recall_on_full_shard_of_random_vectors():
    vectors = (
        np.random.default_rng(1).normal(size=(16_384 + 100, 64)).astype(np.float32)
    )
    nodes, query_vectors = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [16_384]
    )
    layers = small_world.build_layers(nodes, links=24)
    assert [layer.shape for layer in layers] == [
        (16_384, 48),
        (683, 24),
        (29, 24),
        (2, 24),
    ]
    candidates = small_world.search_layers(nodes, layers, query_vectors, beam=128)
    ground_truth = np.argsort(-query_vectors @ nodes.T, axis=1)[:, :20]
    assert np.mean([np.isin(*pair) for pair in zip(ground_truth, candidates)]) >= 0.9
    assert all(len(set(row)) == 128 for row in candidates.tolist())


def test_approximate_neighbours_query_recall(spark, medium_book):
    vectors = {
        row["vec_id"]: row["embedding"] for row in table_rows(medium_book, "embeddings")
    }
    matrix = np.array(list(vectors.values()))
    ids = list(vectors)
    ground_truth = brute_force_top_k(
        matrix @ matrix.T, ids, [row for row, n in enumerate(ids) if n % 20 == 0], 20
    )
    actual = row_multiset(
        queries.approximate_neighbours(spark, medium_book), "query_id", "vec_id"
    )
    assert np.mean([(hit[0], hit[2]) in actual for hit in ground_truth]) >= 0.99


@pytest.mark.parametrize("k", [2, 50])
def test_edge_case_vectors(spark, k):
    embeddings_df = with_clashing_columns(
        create_embeddings_df(
            spark,
            [
                *VALID_VECTORS.items(),
                *VALID_VECTORS.items(),
                *INVALID_ROWS,
                *ZERO_VECTORS.items(),
            ],
        )
    )
    assert row_multiset(
        find_nearest_neighbours(build_graph_index(embeddings_df), embeddings_df, k)
    ) == row_multiset(brute_force_neighbors(VALID_VECTORS, k))
    quantised = {
        n: [math.floor(256 * x) for x in vector]
        for n, vector in (VALID_VECTORS | ZERO_VECTORS).items()
    }
    index = build_block_index(embeddings_df, block_docs=2, shard_rows=4)
    assert row_multiset(search_top_k(index, embeddings_df, k)) == row_multiset(
        brute_force_neighbors(quantised, k)
    )


def test_empty_tables(spark):
    non_empty_df = create_embeddings_df(spark, VALID_VECTORS.items())
    empty_df = create_embeddings_df(spark, [])
    for embeddings_df, queries_df in (
        (non_empty_df, empty_df),
        (empty_df, non_empty_df),
    ):
        assert (
            find_nearest_neighbours(
                build_graph_index(embeddings_df), queries_df, 3
            ).count()
            == 0
        )
        assert (
            search_top_k(build_block_index(embeddings_df), queries_df, 3).count() == 0
        )


def test_block_search_is_exact_with_tied_scores(spark, like_a_cluster):
    matrix = make_skewed_vectors(1500, 6)
    embeddings_df = create_embeddings_df(spark, enumerate(matrix.tolist()))
    weights = np.floor(2 * matrix).astype(int)
    index = build_block_index(embeddings_df, scale=2, block_docs=4, shard_rows=400)
    expected = brute_force_top_k(weights @ weights.T, range(1500), range(0, 1500, 7), 5)
    assert row_multiset(
        search_top_k(index, embeddings_df.filter("vec_id % 7 = 0"), 5, block_rows=80)
    ) == row_multiset(expected)


def test_large_weights_stay_exact_or_saturate(spark):
    embeddings_df = create_embeddings_df(
        spark, [(1, [2.0**22, 1 / 256]), (2, [2.0**22, 3 / 256]), (3, [-1e38, 0])]
    )
    assert row_multiset(
        search_top_k(
            build_block_index(embeddings_df), embeddings_df.filter("vec_id = 1"), 5
        )
    ) == row_multiset([(1, 1, 2, 2**60 + 3), (1, 2, 3, -(2**63 - 1))])


def test_most_blocks_are_pruned_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(2)
    forward_index = np.floor(
        np.repeat(rng.normal(0, 50, (100, 16)), 32, axis=0)
        + rng.normal(0, 3, (3200, 16))
    )
    block_maxima = (
        np.hstack((forward_index, -forward_index)).reshape(100, 32, -1).max(axis=1)
    )
    search = BlockSearch(np.arange(3200), forward_index, block_maxima, 32)
    query_ids = np.arange(0, 3200, 50)
    expected = brute_force_top_k(
        forward_index @ forward_index.T, range(3200), query_ids, 5
    )
    assert row_multiset(
        zip(*search.run(query_ids, forward_index[query_ids], 5))
    ) == row_multiset((hit[0], *hit[2:]) for hit in expected)
    assert search.scored_blocks < 0.05 * 100 * len(query_ids)


def test_exact_query_matches_sql_definition(spark, medium_book):
    result_df = queries.highest_inner_products(spark, medium_book)
    assert row_multiset(result_df) == sql_row_multiset(
        medium_book, definitions.HIGHEST_INNER_PRODUCTS
    )
