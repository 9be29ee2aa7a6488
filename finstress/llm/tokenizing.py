"""Cached tokenization with a ``tokenizers`` file, a few times faster than encoding each text separately.

Most words in a corpus are repeats, so texts are split into chunks at word boundaries. A chunk is tokenized only on
a cache miss; otherwise its token ids are copied from the cache.
"""

from __future__ import annotations

import os
import threading
from functools import cached_property, lru_cache
from pathlib import Path
from string import ascii_letters
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from finstress.cluster.folders import HadoopPath
from finstress.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
)
from finstress.llm.workers import release_memory

# Token ids are passed between operators as binary values with this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

IDLE_SECONDS = 3
_idle_timers: list[threading.Timer] = []

_CHUNKS_PER_CALL = 128
_SEPARATOR = b"\x01"
_PROBE_TEXT = "It's  a Test,\n\n of 1234 café  \tchunks!? ΟΔΟΣ 　 <|endoftext|> e.g. and:\nodd\r\nends. "
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*+,./:;?'))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file from a local path or any Spark-readable URI. Its size scales with the vocabulary."""
    content = (
        HadoopPath(spark, path).read_bytes()
        if urlparse(path).scheme
        else Path(path).read_bytes()
    )
    return spark.sparkContext.broadcast(content.decode())


def encode_texts(
    definition: str, texts: pa.Array, end_id: int, cache_bits: int = 20
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts with the worker's ``Encoder``, which keeps its cache across tasks and is released when idle."""
    while _idle_timers:
        _idle_timers.pop().cancel()
    encoded = _get_encoder(definition, cache_bits).encode(texts, end_id)
    timer = threading.Timer(IDLE_SECONDS, _release_encoder)
    timer.daemon = True
    timer.start()
    _idle_timers.append(timer)
    return encoded


@lru_cache(maxsize=1)
def _get_encoder(definition: str, cache_bits: int) -> Encoder:
    return Encoder(definition, cache_bits)


def _release_encoder() -> None:
    _get_encoder.cache_clear()
    release_memory()


class Encoder:
    """A caching encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Special-token strings in the input are encoded as ordinary text, so a document cannot inject a control token.
    If a probe text shows that tokens can span word boundaries, texts are encoded whole instead of in chunks.
    """

    def __init__(self, definition: str, cache_bits: int = 20):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = definition
        self._separating = _load_tokenizer(definition)
        self._cache = _ChunkCache(
            cache_bits, np.min_scalar_type(max(self._separating.get_vocab().values()))
        )
        expected_ids = _ids(self._separating, _PROBE_TEXT.encode())
        self._separating.add_tokens([AddedToken(_SEPARATOR.decode(), normalized=False)])
        self._separator_id = self._separating.token_to_id(_SEPARATOR.decode())
        self.cuts_words = True
        chunked_ids, _ = self.encode(pa.array([_PROBE_TEXT]), end_id=0)
        self.cuts_words = np.array_equal(chunked_ids[:-1], expected_ids)
        self._cache.clear()

    @cached_property
    def _plain(self) -> Tokenizer:
        return _load_tokenizer(self._definition)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with ``end_id`` after each text, and per-text offsets. Texts must not be null."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self.cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()

        keys = self._cache.keys_of(chunks.dictionary)
        starts, counts, misses = self._cache.find(keys)
        new_ids, counts[misses] = self._encode_apart(
            chunks.dictionary.take(misses).to_numpy(zero_copy_only=False)
        )
        starts[misses] = self._cache.add(keys[misses], new_ids, counts[misses])

        chunk_indices = chunks.indices.to_numpy()
        ids = self._cache.ids[
            concat_ranges(starts[chunk_indices], counts[chunk_indices])
        ].astype(TOKEN_ID_DTYPE)
        token_offsets = lengths_to_offsets(counts[chunk_indices])[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        return np.insert(ids, token_offsets[1:], end_id), token_offsets + np.arange(
            len(token_offsets)
        )

    def _encode_apart(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-chunk counts. Calls are batched, with a separator token isolating each chunk."""
        ids, counts = [np.zeros(0, TOKEN_ID_DTYPE)], []
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL].tolist()
            joined = _SEPARATOR.join(batch) + _SEPARATOR
            if self.cuts_words and joined.count(_SEPARATOR) == len(batch):
                batch_ids = _ids(self._separating, joined)
                is_separator = batch_ids == self._separator_id
                ids.append(batch_ids[~is_separator])
                counts += (
                    np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
                ).tolist()
            else:
                ids += [_ids(self._plain, chunk) for chunk in batch]
                counts += map(len, ids[-len(batch) :])
        return np.concatenate(ids), np.array(counts, np.int64)


class _ChunkCache:
    """A fixed-size, direct-mapped cache of token ids for short chunks. A collision evicts the existing entry.

    Keys contain the chunk's bytes and length, so hits are exact. Chunks too long for a key always miss.
    """

    _KEY_BYTES = 24
    _IDS_PER_SLOT = 6
    _MULTIPLIERS = (
        np.random.default_rng(0).integers(2**63, size=_KEY_BYTES // 8, dtype=np.uint64)
        * 2
        + 1
    )

    def __init__(self, bits: int, id_dtype: np.dtype):
        self._bits, self._id_type = bits, id_dtype
        self.clear()

    def clear(self) -> None:
        # Each row holds the key, followed by the start and count of its ids packed into one 64-bit word.
        self._table = np.zeros((1 << self._bits, self._KEY_BYTES // 8 + 1), np.uint64)
        self.ids, self._used = (
            np.zeros(self._IDS_PER_SLOT << self._bits, self._id_type),
            0,
        )

    def keys_of(self, chunks: pa.Array) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(chunks)
        sizes = np.minimum(np.diff(offsets), self._KEY_BYTES)
        keys = sliding_window_view(np.pad(data, (0, self._KEY_BYTES)), self._KEY_BYTES)[
            offsets[:-1]
        ]
        keys *= np.arange(self._KEY_BYTES) < sizes[:, None]
        keys[:, -1] = sizes
        return keys

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's start in ``ids`` and token count, plus the indices of misses, where both are invalid."""
        if self._used > self._IDS_PER_SLOT << self._bits:
            self.clear()
        entries = self._table[self._slots(keys)]
        starts, counts = np.divmod(entries[:, -1].astype(np.int64), 1 << 16)
        return (
            starts,
            counts,
            np.flatnonzero((entries[:, :-1] != keys.view(np.uint64)).any(axis=1)),
        )

    def add(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Append the token ids of new chunks and return each chunk's start offset."""
        offsets = self._used + lengths_to_offsets(counts)
        self._used = int(offsets[-1])
        if self._used > len(self.ids):
            self.ids = np.pad(self.ids, (0, self._used - len(self.ids)))
        self.ids[offsets[0] : self._used] = ids
        cacheable_indices = np.flatnonzero(keys[:, -1] < self._KEY_BYTES)
        slots, first_indices = np.unique(
            self._slots(keys[cacheable_indices]), return_index=True
        )
        entries = np.column_stack(
            (keys.view(np.uint64), ((offsets[:-1] << 16) + counts).astype(np.uint64))
        )
        self._table[slots] = entries[cacheable_indices[first_indices]]
        return offsets[:-1]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) @ self._MULTIPLIERS) >> np.uint64(64 - self._bits)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ids(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )
    return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag punctuation after an ASCII letter, and each space or newline after a known non-whitespace character.

    Known non-whitespace characters are printable ASCII and U+00C0 to U+07FF (UTF-8 lead bytes C3 to DF).
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    follows_non_whitespace = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    follows_non_whitespace[1:] |= (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = follows_non_whitespace & (
        (next_bytes == 0x20) | (next_bytes == 0x0A)
    )
    candidates = np.flatnonzero((next_bytes > 0x20) & (next_bytes < 0x40))
    is_boundary[
        candidates[
            _IS_PUNCTUATION[next_bytes[candidates]] & _IS_LETTER[prev_bytes[candidates]]
        ]
        + 1
    ] = True
    return is_boundary
