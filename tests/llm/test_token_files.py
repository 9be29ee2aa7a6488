"""Tests for chunked tokenization, directly addressable codes, and token file round trips."""

from functools import cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models

from finstress.llm import direct_codes, queries, tokenizing
from finstress.llm.token_files import (
    TokenFile,
    read_token_files,
    read_tokens_at,
    write_token_files,
)
from finstress.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    reference_token_ids,
    generate_text,
)
from tests.support import table_rows

FRAGMENTS = [
    *" \n\t\r.,!'\x00\x01 \u0085　́éèàΣİ食😀7<",
    "  ",
    "a",
    "s",
    "ll",
    "The",
    "<|endoftext|>",
    "z" * 23,
]


@cache
def small_encoder(path):
    """Return an encoder whose cache is small enough to force frequent evictions and resets."""
    return Encoder(Path(path).read_text(encoding="utf-8"), cache_bits=5)


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=6,
    )
)
@settings(max_examples=400, deadline=None, database=None)
def test_chunked_encoding_matches_full_text_encoding(
    byte_tokenizer, word_tokenizer, texts
):
    for path in (byte_tokenizer, word_tokenizer):
        assert small_encoder(path).cuts_words
        ids, offsets = small_encoder(path).encode(
            pa.array(texts, pa.string()), end_id=2
        )
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == [reference_token_ids(path, text, 2) for text in texts]


def test_chunking_is_disabled_when_tokenizer_merges_across_words():
    vocabulary = {"a": 0, " ": 1, "a ": 2, "\x01": 3}
    encoder = Encoder(Tokenizer(models.BPE(vocabulary, [("a", " ")])).to_str())
    assert not encoder.cuts_words
    assert encoder.encode(pa.array(["a a\x01"]), end_id=9)[0].tolist() == [2, 0, 3, 9]


def test_idle_worker_evicts_cached_encoder(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "IDLE_SECONDS", 0)
    ids, _ = tokenizing.encode_texts(
        Path(byte_tokenizer).read_text(encoding="utf-8"), pa.array(["a b"]), end_id=2
    )
    tokenizing._idle_timers[0].join()
    assert (
        ids.tolist() == reference_token_ids(byte_tokenizer, "a b", 2)
        and tokenizing._get_encoder.cache_info().currsize == 0
    )


@pytest.mark.parametrize("count", [0, 1, 63, 64, 512, 513, 20_000])
@pytest.mark.parametrize("bits", [0, 1, 16, 32])
def test_codes_support_sequential_and_random_access(count, bits):
    rng = np.random.default_rng(count)
    values = (
        rng.integers(2**bits, size=count) >> rng.integers(bits + 1, size=count)
    ).astype(np.uint32)
    codes = direct_codes.DirectCodes(
        np.frombuffer(direct_codes.encode(values), direct_codes.WORD)
    )
    positions = rng.permutation(count)
    assert np.array_equal(codes.decode(), values) and np.array_equal(
        codes.take(positions), values[positions]
    )
    with pytest.raises(IndexError):
        codes.take([count])


def test_frequent_small_values_compress_well():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 50_000), 50_000).astype(
        np.uint32
    )
    assert 8 * len(direct_codes.encode(values)) / len(values) < 9


def assert_round_trip(spark, token_dir, tokenizer, rows):
    expected, start = [], 0
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    ):
        ids = np.array(reference_token_ids(tokenizer, text, 2), TOKEN_ID_DTYPE)
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert row_multiset(read_token_files(spark, token_dir)) == row_multiset(expected)
    return np.frombuffer(b"".join(row[-1] for row in expected), TOKEN_ID_DTYPE)


def test_multiple_files_support_sequential_and_random_access(
    spark, like_a_cluster, byte_tokenizer, output
):
    rows = [(n * 37 % 301, generate_text(n, n % 90)) for n in range(301)]
    manifest = write_token_files(
        documents(spark, rows), output, byte_tokenizer, 2, file_tokens=1000
    ).collect()
    corpus_tokens = assert_round_trip(spark, output, byte_tokenizer, rows)
    assert len(manifest) > 14 and len({entry.part for entry in manifest}) == 7
    for entry in manifest:
        tokens = TokenFile.open(f"{output}/codes/{entry.file}").tokens
        assert tokens.take([0, entry.n_tokens - 1]).tolist() == [
            corpus_tokens[entry.start],
            2,
        ]
    positions = [0, 1, 4321, len(corpus_tokens) - 1]
    assert row_multiset(
        read_tokens_at(spark, output, [*positions, -1, len(corpus_tokens)])
    ) == row_multiset(zip(positions, corpus_tokens[positions]))


def test_edge_case_rows(spark, odd_docs, byte_tokenizer, output):
    write_token_files(odd_docs, output, byte_tokenizer, 2)
    assert_round_trip(spark, output, byte_tokenizer, EDGE_CASE_ROWS)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(odd_docs, output, byte_tokenizer, 2)


def test_empty_table(spark, no_docs, byte_tokenizer, output):
    assert write_token_files(no_docs, output, byte_tokenizer, 2).count() == 0
    assert (
        read_token_files(spark, output).count()
        == read_tokens_at(spark, output, [0]).count()
        == 0
    )


def test_query_matches_reference_tokenizer(spark, small_book, byte_tokenizer):
    texts = {row["doc_id"]: row["text"] for row in table_rows(small_book, "documents")}
    encoded = [
        np.array(reference_token_ids(byte_tokenizer, texts[n], 2), TOKEN_ID_DTYPE)
        for n in sorted(texts)
    ]
    offsets = np.cumsum([0, *map(len, encoded)])
    expected = zip(sorted(texts), offsets, map(len, encoded), map(crc32, encoded))
    assert row_multiset(queries.stored_tokens(spark, small_book)) == row_multiset(
        expected
    )
