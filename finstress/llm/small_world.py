"""Hierarchical navigable small world (HNSW) graph for inner-product search in one shard (Malkov and Yashunin, 2018).

Nodes arrive in random order and each layer is a prefix of the one below, which gives the usual geometric level
distribution without storing levels. Each layer is a fixed-degree adjacency array, with unused slots padded by
self-loops. Both construction and search are vectorised over batches of nodes or queries.
"""

from __future__ import annotations

import numpy as np

from finstress.llm.vectors import select_top_k_per_query

_ROW_BATCH_SIZE = 256
# Number of top candidates expanded per search step. Layers above 0 are searched with a narrow beam.
_EXPANSIONS_PER_STEP = 4
_UPPER_BEAM_WIDTH = 4


def layer_degree(links: int, layer: int) -> int:
    return links if layer else 2 * links


def build_layers(vectors: np.ndarray, links: int) -> list[np.ndarray]:
    """Build one adjacency array per layer, from layer 0 up to a top layer of at most ``links`` nodes."""
    layers, layer_size = [], len(vectors)
    while not layers or len(layers[-1]) > links:
        layers.append(
            _build_layer(vectors[:layer_size], links, layer_degree(links, len(layers)))
        )
        layer_size = -(-layer_size // links)
    return layers


def _build_layer(vectors: np.ndarray, links: int, degree: int) -> np.ndarray:
    """Link each node to a diverse subset of its nearest predecessors, add reverse edges and prune to ``degree``."""
    n_nodes, n_candidates = len(vectors), 4 * links
    batches = [
        np.arange(start, min(start + _ROW_BATCH_SIZE, n_nodes))
        for start in range(0, n_nodes, _ROW_BATCH_SIZE)
    ]
    neighbours = np.vstack(
        [
            _select_diverse_neighbours(
                vectors,
                batch,
                _find_nearest_predecessors(vectors, batch, n_candidates),
                links,
            )
            for batch in batches
        ]
    )
    similarities = np.concatenate(
        [
            _compute_similarities(vectors, nodes, neighbours[nodes]).ravel()
            for nodes in batches
        ]
    )

    sources = np.repeat(np.arange(n_nodes), links)
    targets = neighbours.ravel()
    sources, targets = np.concatenate((sources, targets)), np.concatenate(
        (targets, sources)
    )
    edge_indices, ranks = select_top_k_per_query(
        sources, targets, np.tile(similarities, 2), 2 * n_candidates
    )
    candidates = np.tile(np.arange(n_nodes)[:, None], 2 * n_candidates)
    candidates[sources[edge_indices], ranks] = targets[edge_indices]
    return np.vstack(
        [
            _select_diverse_neighbours(vectors, nodes, candidates[nodes], degree)
            for nodes in batches
        ]
    ).astype(np.int32)


def _find_nearest_predecessors(
    vectors: np.ndarray, nodes: np.ndarray, n_candidates: int
) -> np.ndarray:
    """Find the nearest earlier nodes by brute force, which is exact and beats graph search on a bounded-size shard."""
    end = nodes[-1] + 1
    if end <= n_candidates:
        return np.minimum(np.arange(n_candidates), nodes[:, None])
    similarities = vectors[nodes] @ vectors[:end].T
    similarities[:, nodes[0] :][np.triu_indices(len(nodes))] = -np.inf
    return np.minimum(
        np.argpartition(similarities, -n_candidates, axis=1)[:, -n_candidates:],
        nodes[:, None],
    )


def _compute_similarities(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    return np.where(
        candidates == nodes[:, None],
        -np.inf,
        np.einsum("nd,ncd->nc", vectors[nodes], vectors[candidates]),
    )


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select candidates closer to the node than to any selected neighbour; backfill with the nearest pruned ones."""
    similarities = _compute_similarities(vectors, nodes, candidates)
    order = np.argsort(-similarities, axis=1, kind="stable")[
        :, : max(np.isfinite(similarities).sum(axis=1).max(), degree)
    ]
    candidates, similarities = (
        np.take_along_axis(values, order, axis=1)
        for values in (candidates, similarities)
    )
    candidate_vectors = vectors[candidates]
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        > similarities[:, None, :]
    )
    pruned = np.isinf(similarities)
    for rank in range(candidates.shape[1] - 1):
        pruned[:, rank + 1 :] |= dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
    return np.take_along_axis(
        candidates, np.argsort(pruned, axis=1, kind="stable")[:, :degree], axis=1
    )


def search_layers(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int
) -> np.ndarray:
    """Run a top-down beam search and return the best ``beam`` nodes per query, or all nodes if there are fewer."""
    query_indices = np.arange(len(queries))
    beam = min(beam, len(vectors))
    scores, top_nodes = _select_top_k(
        beam, queries @ vectors[:beam].T, np.tile(np.arange(beam), (len(queries), 1))
    )
    visited = np.zeros((len(queries), len(vectors)), bool)
    visited[:, :beam] = True
    for neighbours in reversed(layers):
        expanded = top_nodes >= len(neighbours)
        active = query_indices
        layer_beam = beam if neighbours is layers[0] else _UPPER_BEAM_WIDTH
        while len(active := active[~expanded[active, :layer_beam].all(axis=1)]):
            new_nodes, new_scores = [], []
            for beam_indices in np.argsort(
                expanded[active, :layer_beam], axis=1, kind="stable"
            ).T[:_EXPANSIONS_PER_STEP]:
                is_unexpanded = ~expanded[active, beam_indices]
                nodes = neighbours[
                    np.where(is_unexpanded, top_nodes[active, beam_indices], 0)
                ]
                row, column = np.nonzero(
                    is_unexpanded[:, None] & ~visited[active[:, None], nodes]
                )
                pair_queries = active[row]
                pair_nodes = nodes[row, column]
                expanded[active, beam_indices] = visited[pair_queries, pair_nodes] = (
                    True
                )
                similarities = np.full(nodes.shape, -np.inf, scores.dtype)
                similarities[row, column] = np.einsum(
                    "nd,nd->n", queries[pair_queries], vectors[pair_nodes]
                )
                new_nodes.append(nodes)
                new_scores.append(similarities)
            all_nodes = np.hstack((top_nodes[active], *new_nodes))
            all_scores = np.hstack((scores[active], *new_scores))
            all_expanded = np.pad(
                expanded[active], ((0, 0), (0, all_nodes.shape[1] - beam))
            )
            scores[active], top_nodes[active], expanded[active] = _select_top_k(
                beam, all_scores, all_nodes, all_expanded
            )
    return top_nodes


def _select_top_k(
    k: int, scores: np.ndarray, *aligned_arrays: np.ndarray
) -> list[np.ndarray]:
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return [
        np.take_along_axis(matrix, order, axis=1)
        for matrix in (scores, *aligned_arrays)
    ]
