"""Weighted source mixing, interleaved so that any contiguous range of the mix approximates the target weights.

Each source's documents are shuffled, concatenated, repeated if the source is too small, and split into blocks with
a fixed word count. Output slots are assigned to sources using the van der Corput sequence, and a source's r-th slot
receives its r-th block. Uses only built-in Spark functions and supports any number of sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from finstress.cluster.ranking import add_row_numbers
from finstress.cluster.scratch import ScratchSpace
from finstress.cluster.skew import get_shuffle_partitions
from finstress.llm.spreading import broadcast_if_small, salted_join, add_prefix_sum
from finstress.llm.words import word_count

# Bin size for the range join of points to sources, which runs as an equi-join on the bin number (``page``).
_PAGE_POINTS = 64


@dataclass(frozen=True)
class Mixture:
    """A mixing plan. ``row`` is a document's content key; ``origin`` wraps its source in a struct for null-safe joins.

    - ``documents``: ``row``, ``origin``, ``doc_id``, ``size``, ``begin`` (word offset within the shuffled source),
      ``source_size`` and ``target``.
    - ``spans``: the mix itself. Each row places ``length`` words of a document, from word ``start``, at ``offset``
      in ``slot`` for the given source ``epoch``. Only a source's last block may be partial.
    """

    documents: DataFrame
    spans: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        join_keys = ["row", "origin", "begin"]
        sampled_words = self.spans.groupBy(*join_keys).agg(
            F.sum("length").alias("taken")
        )
        return self.documents.join(sampled_words, join_keys, "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "origin.source",
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` in full, once per epoch in which at least half of its words are sampled."""
        copy_counts = ScratchSpace(docs.sparkSession, "copies").keep(
            self.spans.groupBy("row", "begin", "epoch", "size")
            .agg(F.sum("length").alias("taken"))
            .filter("2 * taken >= size")
            .groupBy("row")
            .count()
        )
        keyed_docs = docs.select(_row_key(self.seed), struct("*").alias("content"))
        keyed_docs = keyed_docs.join(broadcast_if_small(copy_counts), "row")
        if not self.documents.groupBy("row").count().filter("count > 1").isEmpty():
            # Duplicate rows share one combined copy count, so deduplicate before exploding.
            keyed_docs = keyed_docs.dropDuplicates(["row"])
        return keyed_docs.select("content", explode(sequence(lit(1), "count"))).select(
            "content.*"
        )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin in source code point order, nulls last."""
    ranked_sources = add_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return ranked_sources.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of ``share`` times the total word count of ``docs``, allocated by the ``weight`` of each ``source``.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to the other sources
    by weight. Each source then meets its target to the nearest word. The plan depends only on the rows and ``seed``.

    Null is treated as a regular source, and sources without a positive weight contribute nothing. Null or empty
    texts have size 0 and are never sampled. Every row counts as a document, even with a null or duplicate id. Empty
    input produces an empty mix. Columns other than ``doc_id``, ``source`` and ``text`` are ignored.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative, and max_epochs and block_words must be at least 1"
        )
    scratch = ScratchSpace(docs.sparkSession, "mixture")
    source_key = struct("source").alias("origin")
    doc_sizes = scratch.keep(
        docs.select(
            _row_key(seed), source_key, "doc_id", word_count(col("text")).alias("size")
        )
    )
    valid_weights = (
        weights.filter("weight > 0")
        .groupBy(source_key)
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    totals = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = _with_targets(
        scratch.keep(totals.join(valid_weights, "origin", "left").fillna(0, "weight")),
        share,
        max_epochs,
    )
    sources = sources.selectExpr(
        "*",
        "bigint(round(target)) AS quota",
        f"(quota + {block_words - 1}) div {block_words} AS blocks",
    )
    sources = scratch.keep(
        add_prefix_sum(
            sources, "0", ["xxhash64(origin)", "origin"], "blocks", "first_point"
        )
    )

    shuffled_docs = scratch.keep(
        add_prefix_sum(doc_sizes, "origin", ["row.draw", "row"], "size", "begin")
    )
    quotas = sources.select("origin", "source_size", "target", "quota")
    documents = salted_join(shuffled_docs, quotas, "origin", ["row", "begin"])
    spans = build_source_schedule(sources).join(
        _split_into_blocks(documents, block_words), ["origin", "block"]
    )
    return Mixture(documents.drop("quota"), spans, seed)


def build_source_schedule(sources: DataFrame) -> DataFrame:
    """Return each ``slot`` (consecutive from 0) with its ``origin`` and ``block``, its rank within that source.

    ``sources`` encodes the cumulative weights as integer ranges of ``blocks`` points starting at ``first_point``.
    Step i of the van der Corput sequence is the bit reversal of i, and points beyond the last range are skipped.
    Every point occurs exactly once, so each source gets exactly one slot per block.
    """
    spark = sources.sparkSession
    total_blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    n_bits = max(total_blocks - 1, 1).bit_length()
    reversed_bits = " + ".join(
        f"shiftleft(bigint(getbit(id, {bit})), {n_bits - 1 - bit})"
        for bit in range(n_bits)
    )
    points = spark.range(
        1 << n_bits, numPartitions=get_shuffle_partitions(spark)
    ).selectExpr(
        "id AS step", f"{reversed_bits} AS point", f"point div {_PAGE_POINTS} AS page"
    )
    source_ranges = sources.filter("blocks > 0").selectExpr(
        "origin", "first_point", "first_point + blocks AS end_point"
    )
    # Avoid a broadcast join: Spark estimates the pages' size from the small sources table, but they grow with the mix.
    return (
        points.join(_explode_pages(source_ranges).hint("shuffle_hash"), "page")
        .filter("point >= first_point AND point < end_point")
        .selectExpr(
            f"{_count_earlier_points_below(f'{total_blocks}L', n_bits)} AS slot",
            "origin",
            f"{_count_earlier_points_below('end_point', n_bits)} - {_count_earlier_points_below('first_point', n_bits)} AS block",
        )
    )


def _count_earlier_points_below(limit: str, n_bits: int) -> str:
    """Build SQL counting the steps before ``step`` with a point below ``limit``, to rank without a sort or window.

    Each set bit b of the step represents the 2^b earlier steps that share its higher bits. Their points are evenly
    spaced and start at the low bits of the step's own point, so they can be counted with a single division.
    """
    terms = (
        f"getbit(step, {bit}) * (({limit} - point % {stride // 2}L + {stride - 1}L) div {stride}L)"
        for bit, stride in ((bit, 1 << (n_bits - bit)) for bit in range(n_bits))
    )
    return f"({' + '.join(terms)})"


def _explode_pages(source_ranges: DataFrame, pages_per_task: int = 4096) -> DataFrame:
    """Explode each range into one row per page it overlaps, in two stages to spread large sources across tasks."""
    first_page = f"first_point div {_PAGE_POINTS}"
    last_page = f"(end_point - 1) div {_PAGE_POINTS}"
    return (
        source_ranges.selectExpr(
            "*",
            f"explode(sequence({first_page}, {last_page}, {pages_per_task})) AS lead",
        )
        .repartition("origin", "lead")
        .selectExpr(
            "*",
            f"explode(sequence(lead, least(lead + {pages_per_task - 1}, {last_page}))) AS page",
        )
    )


def _row_key(seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), "doc_id", "source", "text").alias("draw"), "doc_id"
    ).alias("row")


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: increase the words per unit weight until no more sources reach their cap."""
    max_words = max_epochs * col("source_size")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = max_words <= col("weight") * words_per_weight
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            # Sum as decimals so that the result does not depend on aggregation order.
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target",
                least(max_words.cast("double"), col("weight") * words_per_weight),
            )
        words_per_weight = (share * total_words - capped_words) / float(uncapped_weight)
        prev_n_capped = n_capped


def _split_into_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Split each document into one span per epoch and block it overlaps, up to its source's quota."""
    return (
        documents.filter("size > 0 AND begin < quota")
        .selectExpr(
            "*", "explode(sequence(0L, (quota - 1 - begin) div source_size)) AS epoch"
        )
        .selectExpr(
            "*",
            "begin + epoch * source_size AS low",
            "least(low + size, quota) AS high",
        )
        .selectExpr(
            "*",
            f"explode(sequence(low div {block_words}, (high - 1) div {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(low, block * {block_words}) AS cut")
        .selectExpr(
            *("origin", "block", "row", "begin", "doc_id", "size", "epoch"),
            f"cut % {block_words} AS offset",
            "cut - low AS start",
            f"least(high, (block + 1) * {block_words}) - cut AS length",
        )
    )
