"""Tests for sequence packing: tokens are assigned once, padding is low, and the fit is a least-squares minimum."""

from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from finstress.llm import queries
from finstress.llm.packing import assemble_sequences, pack_documents, pack_pieces
from finstress.llm.packing_plan import (
    pack_best_fit,
    enumerate_patterns,
    fit_repeats,
    plan_sequences,
)
from finstress.llm.tokenizing import TOKEN_ID_DTYPE
from tests.by_hand import group_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    reference_token_ids,
    with_clashing_columns,
)
from tests.support import collect_rows, table_rows

HISTOGRAMS = st.lists(st.integers(0, 12), min_size=1, max_size=40).map(
    lambda counts: np.array([0, *counts])
)


@given(HISTOGRAMS, st.sampled_from([1, 10**9]))
@settings(deadline=None, database=None)
def test_plan_assigns_every_piece_exactly_once(histogram, scale):
    fitted, residual = plan_sequences(histogram * scale)
    assigned_counts = Counter()
    for runs, repeats in fitted + residual:
        assert repeats > 0 and sum(length * count for length, count in runs) < len(
            histogram
        )
        for length, count in runs:
            assigned_counts[length] += count * repeats
    assert assigned_counts == Counter(dict(enumerate(histogram * scale)))
    assert all(
        sum(length * count for length, count in runs) == len(histogram) - 1
        for runs, _ in fitted
    )


@given(HISTOGRAMS)
@settings(deadline=None, database=None)
def test_residual_packing_matches_naive_best_fit_decreasing(histogram):
    free_capacities = []
    for length in np.repeat(np.arange(len(histogram)), histogram)[::-1]:
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= length),
            default=None,
        )
        if best_fit is None:
            free_capacities.append(len(histogram) - 1 - length)
        else:
            free_capacities[free_capacities.index(best_fit)] -= length
    assert sum(pattern.repeats for pattern in pack_best_fit(histogram.tolist())) == len(
        free_capacities
    )


def test_fit_satisfies_optimality_conditions():
    histogram = np.array([0, *np.random.default_rng(0).integers(1000, size=24)])
    patterns = enumerate_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    pattern_tokens = np.array(
        [np.bincount(lengths, minlength=25) for lengths in patterns]
    ) * np.arange(25)
    target_tokens = histogram * np.arange(25)
    gradient = (
        pattern_tokens
        @ (repeats @ pattern_tokens - target_tokens)
        / (pattern_tokens @ target_tokens).max()
    )
    assert (
        repeats.min() >= 0
        and gradient.min() > -1e-3
        and np.abs(gradient[repeats > 0]).max() < 1e-3
    )


def test_patterns_find_optimal_packing_that_best_fit_misses():
    histogram = np.bincount([44, 32, 24] * 600, minlength=101)
    fitted, residual = plan_sequences(histogram)
    assert sum(pattern.repeats for pattern in fitted) == 600 and not residual
    assert sum(pattern.repeats for pattern in pack_best_fit(histogram.tolist())) == 650


def count_sequences(packed_df, capacity):
    sequences = group_rows(
        sorted(collect_rows(packed_df), key=lambda row: row["offset"]), "sequence_id"
    )
    for pieces in sequences.values():
        end_offsets = np.cumsum([piece["length"] for piece in pieces])
        assert [piece["offset"] for piece in pieces] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= capacity
    assert sorted(sequences) == [
        (sequence_id,) for sequence_id in range(len(sequences))
    ]
    return len(sequences)


def split_into_token_chunks(tokenizer, rows, capacity):
    for doc_id, text, *_ in rows:
        ids = np.array(reference_token_ids(tokenizer, text, 1), TOKEN_ID_DTYPE)
        for index, piece in enumerate(
            np.split(ids, range(capacity, len(ids), capacity))
        ):
            yield doc_id, index, index * capacity, len(piece), piece.tobytes()


def test_query_uses_minimum_number_of_sequences(spark, small_book, word_tokenizer):
    rows = [(row["doc_id"], row["text"]) for row in table_rows(small_book, "documents")]
    expected = [
        (*piece[:4], crc32(piece[4]))
        for piece in split_into_token_chunks(word_tokenizer, rows, 4096)
    ]
    packed_df = queries.packed_pieces(spark, small_book)
    assert row_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == row_multiset(expected)
    assert count_sequences(packed_df, 4096) == -(
        -sum(piece[3] for piece in expected) // 4096
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(
    spark, like_a_cluster, settings
):
    pieces_df = with_clashing_columns(spark.range(6000).toDF("doc_id")).drop(
        "piece", "length"
    )
    pieces_df = pieces_df.selectExpr(
        "*", "0 AS piece", "if(doc_id % 3 = 0, 7, 1 + doc_id * doc_id % 61) AS length"
    )
    packed_df = pack_pieces(pieces_df, 64)
    assignments = row_multiset(packed_df, "doc_id", "sequence_id", "offset", "rank")
    assert (
        count_sequences(packed_df, 64)
        <= 1.01 * pieces_df.groupBy().sum("length").first()[0] / 64
    )
    settings({"spark.sql.shuffle.partitions": "2"})
    assert (
        row_multiset(
            pack_pieces(pieces_df.repartition(3), 64),
            "doc_id",
            "sequence_id",
            "offset",
            "rank",
        )
        == assignments
    )


def test_edge_case_rows_round_trip_through_sequences(odd_docs, word_tokenizer):
    packed_df = pack_documents(odd_docs, word_tokenizer, end_id=1, capacity=128)
    expected = list(split_into_token_chunks(word_tokenizer, EDGE_CASE_ROWS, 128))
    assert row_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == row_multiset(expected)
    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_sequences(packed_df, 128)
    unpacked = [
        (doc_id, ids.tobytes())
        for row in sequences
        for doc_id, ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, TOKEN_ID_DTYPE), row.offsets[1:]),
        )
    ]
    assert row_multiset(unpacked) == row_multiset(
        (piece[0], piece[4]) for piece in expected
    )


def test_empty_table(no_docs, word_tokenizer):
    assert pack_documents(no_docs, word_tokenizer, end_id=1).count() == 0


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )
