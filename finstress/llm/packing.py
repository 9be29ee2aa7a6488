"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed the capacity.

Spark tokenizes the corpus and builds a histogram of piece lengths. ``packing_plan`` turns the histogram into packing
patterns, and each piece is then assigned a sequence and offset based on its rank among pieces of the same length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    when,
)

from finstress.cluster.scratch import ScratchSpace
from finstress.llm.packing_plan import PackingPattern, plan_sequences
from finstress.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
)
from finstress.llm.spreading import add_prefix_sum
from finstress.llm.tokenizing import TOKEN_ID_DTYPE, encode_texts, broadcast_tokenizer
from finstress.llm.workers import map_texts

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize and split documents, then assign the pieces to sequences. See ``split_into_pieces`` and ``pack_pieces``."""
    return pack_pieces(split_into_pieces(docs, tokenizer, end_id, capacity), capacity)


def split_into_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (offset in the document), ``length`` and ``ids`` (little-endian
    32-bit). A null or empty text yields one piece containing only ``end_id``. Every row is processed, including those
    with a null or duplicate id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def encode_and_split(texts: pa.Array) -> pa.Array:
        token_ids, offsets = encode_texts(tokenizer_bc.value, texts, end_id)
        piece_counts = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], piece_counts) + capacity * concat_ranges(
            0, piece_counts
        )
        return to_list_array(
            to_binary_array(token_ids, np.append(starts, len(token_ids))),
            lengths_to_offsets(piece_counts),
        )

    pieces_col = map_texts(
        docs.sparkSession, col("text"), encode_and_split, "array<binary>"
    )
    encoded = docs.select("doc_id", pieces_col.alias("pieces"))
    return encoded.select(
        "doc_id", posexplode("pieces").alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) div {TOKEN_ID_DTYPE.itemsize} AS length",
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Deterministically assign each piece a ``sequence_id`` (0-based) and an ``offset`` within it, leaving no gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Existing ``sequence_id`` and ``offset``
    columns are replaced, and other columns pass through. Duplicate rows are placed separately. Empty input returns
    no rows.
    """
    spark = pieces.sparkSession
    materialized = ScratchSpace(spark, "pieces").keep(
        pieces.drop("sequence_id", "offset")
    )
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in materialized.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        histogram[length] = count
    fitted, residual = plan_sequences(histogram)
    # Small enough to broadcast: each pattern adds a few rows, and the capacity bounds the number of patterns.
    placements = broadcast(
        spark.createDataFrame(_build_placements(fitted + residual, capacity))
    )

    keyed_pieces = materialized.select("length", struct("*").alias("content"))
    sort_keys = [
        "xxhash64(content.doc_id, content.piece)",
        "content.doc_id",
        "content.piece",
    ]
    return (
        add_prefix_sum(keyed_pieces, "length", sort_keys, "1", "rank")
        .join(placements, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "content.*",
            "first_sequence + (rank - first_rank) div copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (earlier, ids) -> concat(earlier, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _build_placements(patterns: list[PackingPattern], capacity: int) -> pa.Table:
    """Build a lookup table with one row per pattern run: its piece length, rank range, and first sequence and offset."""
    rows = []
    next_rank = [0] * (capacity + 1)
    sequence_id = 0
    for runs, repeats in patterns:
        offset = 0
        for length, copies in runs:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + copies * repeats,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
    return pa.table(
        dict(
            zip(
                _PLACEMENT_COLUMNS,
                np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T,
            )
        )
    )
