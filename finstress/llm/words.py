"""Word counting and hashing, with words delimited by ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from finstress.llm.ragged import lengths_to_offsets

WHITE_SPACE = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


class TokenizedTexts(NamedTuple):
    """Flattened word hashes and byte lengths for a batch of texts, with per-text offsets in ``bounds``."""

    hashes: np.ndarray
    byte_lengths: np.ndarray
    bounds: np.ndarray


def hash_words(texts: pa.Array) -> TokenizedTexts:
    """Compute 64-bit hashes of all words after ASCII lowercasing. Each distinct word is hashed once."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    indices = encoded.indices.to_numpy()
    byte_lengths = pc.binary_length(encoded.dictionary).to_numpy()[indices]
    # Leading or trailing whitespace produces an empty token.
    is_word = byte_lengths > 0
    return TokenizedTexts(
        hashes[indices[is_word]],
        byte_lengths[is_word],
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )
