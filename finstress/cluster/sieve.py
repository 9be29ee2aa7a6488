"""Bloom filter for pruning rows of a large table that cannot match any join key.

The filter is a broadcast table of bigints, in which each key sets three bits of one word. It only selects candidate
rows for the exact join, so a saturated filter produces more false positives but does not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from finstress.functions.formulas import with_columns, named

# Caps the broadcast size regardless of key count. Only nonzero words are broadcast, so small key sets are cheap.
MAX_WORDS = 2**21


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on the columns of ``keys_df``."""
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = f"shiftrightunsigned({key_hash}, 18) % {max_words}"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = (
        with_columns(keys_df, _word=word_index)
        .groupBy("_word")
        .agg(*named(_set=f"bit_or({bit_mask})"))
    )
    probed_df = with_columns(df, _word=word_index, _bits=bit_mask).join(
        broadcast(bloom_df), "_word", "left"
    )
    may_match = "(coalesce(_set, 0L) & _bits) = _bits"
    return probed_df.filter(may_match).select(*df.columns), probed_df.filter(
        f"NOT {may_match}"
    ).select(*df.columns)
