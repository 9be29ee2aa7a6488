"""Line-level deduplication across documents, removing menus, licence lines, copied passages and the like.

Only line hashes are sorted. The result is one small bitmap per affected document, which can be stored and applied
to the texts later. Uses only built-in Spark functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    expr,
    first,
    lag,
    length,
    lit,
    lower,
    map_from_entries,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from finstress.cluster.scratch import ScratchSpace
from finstress.cluster.skew import find_skewed_keys
from finstress.llm.spreading import MIN_BLOCK_ROWS, broadcast_if_small
from finstress.llm.words import WHITE_SPACE

# Use two 64-bit hashes so that collisions are negligible even across trillions of lines.
_HASH_COLUMNS = ("key_high", "key_low")
_DOCUMENT_KEY = ("doc_id", "text_hash")
_POSITION_KEY = (*_DOCUMENT_KEY, "position")


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = True
) -> DataFrame:
    """Remove lines that are duplicated across documents. See ``build_keep_bitmaps`` and ``apply_bitmaps``."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_documents, keep_first))


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``keep`` bitmap for each document that has lines to drop.

    ``text`` is split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key occurs in at least ``min_documents`` documents, all its occurrences are dropped, except
    the first by ``doc_id`` and position when ``keep_first`` is set.

    ``keep`` maps a word index w to a 64-bit mask in which bit b is set if line 64 * w + b is kept. Words with no
    dropped lines are omitted.

    Blank lines are always kept, so null and empty texts are unaffected. Rows with the same ``doc_id`` (including
    null) count as one document, and duplicate rows share one bitmap. Other columns are ignored.
    """
    spark = docs.sparkSession
    with ScratchSpace(spark, "line-hashes") as scratch:
        dropped_lines = _find_lines_to_drop(
            scratch.keep(_hash_lines(docs)), min_documents, keep_first, scratch
        )
        masks = dropped_lines.groupBy(
            *_DOCUMENT_KEY, expr("int(position div 64) AS word")
        ).agg(expr("~bit_or(shiftleft(1L, position % 64)) AS mask"))
        bitmaps = masks.groupBy(*_DOCUMENT_KEY).agg(
            map_from_entries(sort_array(collect_list(struct("word", "mask")))).alias(
                "keep"
            )
        )
        return ScratchSpace(spark, "line-bitmaps").keep(bitmaps)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of each ``text`` by its bitmap, and add ``n_lines`` (before filtering) and ``n_dropped``.

    A null or empty text counts as one line and is left unchanged; a text with all lines dropped becomes empty.
    Existing ``n_lines`` and ``n_dropped`` columns are overwritten; all other columns pass through.
    """
    keyed_docs = docs.selectExpr(
        "struct(doc_id, xxhash64(text) AS text_hash) AS id", "struct(*) AS row"
    )
    keyed_bitmaps = broadcast_if_small(
        bitmaps.select(struct(*_DOCUMENT_KEY).alias("id"), "keep"), "1 + size(keep)"
    )
    joined_df = keyed_docs.join(keyed_bitmaps, "id", "left")
    filter_sql = """if(keep IS NULL, lines, flatten(transform(
        transform(sequence(0, int((size(lines) - 1) div 64)), word -> coalesce(try_element_at(keep, word), -1L)),
        (mask, word) -> filter(slice(lines, 64 * word + 1, 64), (line, bit) -> getbit(mask, bit) = 1))))"""
    split_df = joined_df.withColumn("lines", _split_lines(col("row.text"))).withColumn(
        "kept", expr(filter_sql)
    )
    output_cols = {
        "text": when(col("keep").isNull(), col("row.text")).otherwise(
            array_join("kept", "\n")
        ),
        "n_lines": size("lines").cast("bigint"),
        "n_dropped": (size("lines") - size("kept")).cast("bigint"),
    }
    names = [
        name for name in docs.columns if name.lower() not in ("n_lines", "n_dropped")
    ] + ["n_lines", "n_dropped"]
    return split_df.select(
        *(output_cols.get(name.lower(), col("row")[name]).alias(name) for name in names)
    )


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _hash_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text").select(
        *_DOCUMENT_KEY, posexplode(_split_lines(col("text"))).alias("position", "line")
    )
    trimmed_df = lines.select(
        *_POSITION_KEY, btrim("line", lit(WHITE_SPACE)).alias("line")
    ).filter("line <> ''")
    # ASCII fast path: lower() is much faster than translate() and only affects A-Z on ASCII-only lines.
    dedup_key = when(length("line") == octet_length("line"), lower("line")).otherwise(
        translate("line", ascii_uppercase, ascii_lowercase)
    )
    return trimmed_df.withColumn("key", dedup_key).select(
        xxhash64("key").alias("key_high"),
        xxhash64(lit(1), "key").alias("key_low"),
        *_POSITION_KEY,
    )


def _find_lines_to_drop(
    lines: DataFrame, min_documents: int, keep_first: bool, scratch: ScratchSpace
) -> DataFrame:
    """Find duplicate lines by range-partitioning on hash and windowing each hash by document and position.

    A skewed hash has too many rows for one task, so it may be split across partitions at document boundaries. The
    window then cannot compute its document count or first occurrence, so both are pre-aggregated. That table is safe
    to broadcast: there is at most one skewed hash per block of lines, and the session config bounds the block count.
    """
    skewed_keys = find_skewed_keys(
        lines, _HASH_COLUMNS, f"xxhash64({', '.join(_POSITION_KEY)})", MIN_BLOCK_ROWS
    ).select("_key.*")
    position_key = struct(*_POSITION_KEY)
    doc_key = struct("doc_id")
    skew_stats = scratch.keep(
        lines.join(broadcast(skewed_keys), list(_HASH_COLUMNS), "left_semi")
        .groupBy(*_HASH_COLUMNS)
        .agg(
            count_distinct(doc_key).alias("crowd_documents"),
            F.min(position_key).alias("crowd_first"),
        )
    )
    partition_cols = [*_HASH_COLUMNS, "part"]
    sorted_lines = (
        lines.join(broadcast(skew_stats), list(_HASH_COLUMNS), "left")
        .withColumn("part", when(col("crowd_first").isNotNull(), col("doc_id")))
        .repartitionByRange(*partition_cols)
        .sortWithinPartitions(*partition_cols, *_POSITION_KEY)
    )
    window = Window.partitionBy(*partition_cols).orderBy(*_POSITION_KEY)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_count = count_if(~col("previous").eqNullSafe(doc_key)).over(full_window)
    line_stats = sorted_lines.withColumn("previous", lag(doc_key).over(window)).select(
        *_POSITION_KEY,
        (
            coalesce("crowd_first", first(position_key).over(full_window))
            == position_key
        ).alias("is_first"),
        coalesce("crowd_documents", doc_count).alias("found_in"),
    )
    duplicates = line_stats.filter(col("found_in") >= min_documents)
    return (duplicates.filter("NOT is_first") if keep_first else duplicates).select(
        *_POSITION_KEY
    )
