"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from finstress.cluster.scratch import ScratchSpace
from finstress.llm import definitions, minhash, near_duplicates, queries
from finstress.llm.components import connected_components
from finstress.llm.minhash import Similarity
from finstress.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    create_df,
    generate_text,
    sql_row_multiset,
)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows, similarity):
    shingles, width = {}, similarity.shingle_words
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + width]) for n in range(max(len(words) - width, 0) + 1)
        } - {()}
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingles.items(), 2)
        if a
        and 100 * (overlap := len(a & b))
        >= similarity.percent * (len(a) + len(b) - overlap)
    ]
    return [
        (n, len(shingles[n]), root, n == root)
        for n, root in reference_connected_components(shingles, edges).items()
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["the", "of", f"w{rng.random()}"])
    return " ".join(words)


def make_skewed_rows():
    """Return exact duplicates, a cluster near the threshold, a chain of edits, and documents sharing a passage."""
    rng = random.Random(4)
    texts = [
        generate_text(1, 50).upper() if n % 2 else generate_text(1, 50)
        for n in range(300)
    ]
    texts += [
        apply_random_edits(rng, generate_text(2, 120), rng.randint(1, 6))
        for _ in range(300)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[-60:]]
    chain = [generate_text(3, 100)]
    while len(chain) < 60:
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts += chain + [
        f"{generate_text(4, 70)} {generate_text(100 + n, 20)}" for n in range(150)
    ]
    texts += ["a b", "A\tB", "a b c", "a b c a b c", "É", "é", "a b", "", None]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [(Similarity(3, 85), 8000), (Similarity(), 250_000)],
)
def test_matches_brute_force(spark, like_a_cluster, similarity, block_shingles):
    rows = make_skewed_rows()
    result_df = find_near_duplicates(documents(spark, rows), similarity, block_shingles)
    assert row_multiset(result_df) == row_multiset(
        brute_force_near_duplicates(rows, similarity)
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(102)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:87])), (3, " ".join(words[-86:]))]
    result_df = find_near_duplicates(documents(spark, rows), Similarity(3, 85))
    assert row_multiset(result_df) == row_multiset(
        [(1, 100, 1, True), (2, 85, 1, False), (3, 84, 3, True)]
    )


def test_query_matches_sql_definition(spark, medium_book):
    result_df = queries.near_duplicate_groups(spark, medium_book)
    assert row_multiset(result_df) == sql_row_multiset(
        medium_book, definitions.NEAR_DUPLICATE_GROUPS
    )


def test_half_key_collision_rate_matches_theory():
    similarity = Similarity(shingle_words=1, percent=80)
    pairs = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 45))
        for pair in range(1000)
        for start in (0, 5)
    ]
    half_keys = np.array(
        minhash.sketch(pa.array(pairs), similarity).field("halves").to_pylist()
    )
    collisions = (half_keys[0::2] == half_keys[1::2]).reshape(
        1000, 2, similarity.halves_per_side
    )
    assert (
        collisions.mean() == pytest.approx(0.8**4, abs=0.01)
        and collisions.any(axis=2).all()
    )
    assert 2 * (1 - 0.8**4) ** similarity.halves_per_side <= similarity.miss_rate


@pytest.fixture
def tiled(monkeypatch):
    """Record the number of member rows replicated to block pairs in each pass."""
    counts = []
    block_pairs = near_duplicates._block_pairs

    def block_pairs_spy(*args):
        counts.append(block_pairs(*args).count())
        return block_pairs(*args)

    monkeypatch.setattr(near_duplicates, "_block_pairs", block_pairs_spy)
    return counts


def test_tight_clusters_and_shared_passages_avoid_block_pairs(spark, tiled):
    rng = random.Random(5)
    texts = [apply_random_edits(rng, generate_text(1, 200), 1) for _ in range(500)]
    texts += [f"{generate_text(2, 80)} {generate_text(n, 30)}" for n in range(10, 510)]
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), block_shingles=5000
    )
    assert result_df.filter("kept").count() == 501 and sum(tiled) < 100


def fill_template(rng, template, n_fields):
    """Replace `n_fields` random words in the template with values unique to this document."""
    words = template.split()
    for position in rng.sample(range(len(words)), n_fields):
        words[position] = f"w{rng.random()}"
    return " ".join(words)


def test_overlapping_and_loose_clusters_take_linear_work(spark, tiled):
    rng = random.Random(7)
    texts = [
        fill_template(rng, f"{generate_text(1, 165)} {generate_text(2 + n % 2, 35)}", 1)
        for n in range(600)
    ]
    texts += [fill_template(rng, generate_text(5, 200), n % 8) for n in range(400)]
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(documents(spark, rows), block_shingles=5000)
    assert row_multiset(result_df) == row_multiset(
        brute_force_near_duplicates(rows, Similarity())
    )
    assert sum(tiled) < len(rows)


def test_single_edge_merges_two_clusters(spark):
    rng = random.Random(8)
    words = [f"w{n}" for n in range(260)]
    texts = [
        fill_template(rng, " ".join(words[start : start + 200]), 1)
        for start in (0, 45)
        for _ in range(150)
    ]
    # These two documents each match only one cluster, and are just similar enough to match each other.
    texts += [" ".join(words[start : start + 200]) for start in (12, 33)]
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), block_shingles=3000
    )
    assert row_multiset(result_df, "component_id") == {(0,): len(texts)}


def test_edge_case_rows(odd_docs):
    texts_by_id = {n: text for n, text, *_ in EDGE_CASE_ROWS if n is not None}
    assert row_multiset(find_near_duplicates(odd_docs)) == row_multiset(
        brute_force_near_duplicates(texts_by_id.items(), Similarity())
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns and row_multiset(
        deduped_df, "doc_id"
    ) == row_multiset((n,) for n in [None, *texts_by_id] if n != 4)


def test_empty_table(no_docs):
    assert find_near_duplicates(no_docs).count() == 0


def test_connected_components_on_chains_stars_and_random_edges(spark):
    rng = random.Random(6)
    shuffled = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(range(300), range(1, 301)),
        *zip(shuffled, shuffled[1:]),
        *((2999, n) for n in range(2000, 2999)),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with ScratchSpace(spark, "test") as scratch:
        actual = row_multiset(
            connected_components(create_df(spark, edges, "a bigint, b bigint"), scratch)
        )
    assert actual == row_multiset(
        (node, root) for node, root in expected.items() if node != root
    )
