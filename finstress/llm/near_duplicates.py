"""Exact and near-duplicate detection using MinHash LSH with tensored banding. Edges are verified on full shingle sets.

1. Deduplicate documents with identical shingle sets.
2. Pair half keys to form the LSH bucket keys, and select a leader for each bucket. Buckets with the same leader merge
   into one *candidate group*, so every candidate pair shares a group and each text is shuffled once per group rather
   than once per hash table.
3. Split the groups into blocks of bounded size, replicate the leader to each, and compare exactly within each block.
   This fully resolves small groups and connects most members of large groups to the leader.
4. In a large group, a member's overlap with the leader gives an upper bound on its overlap with any other member.
   Only members that this exact bound cannot prune are compared across blocks, two blocks per task. Members that are
   not connected to the leader but may match each other, such as a second cluster, get a new leader and repeat step 3.
5. Merge the spanning edges from all blocks into connected components. No step caps the candidates or materializes
   the candidate pairs.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    posexplode,
    struct,
    when,
    xxhash64,
)

from finstress.cluster.scratch import ScratchSpace
from finstress.cluster.skew import get_shuffle_partitions
from finstress.llm import minhash
from finstress.llm.components import connected_components
from finstress.llm.minhash import Similarity
from finstress.llm.ragged import to_list_array
from finstress.llm.spreading import broadcast_if_small, salted_join
from finstress.llm.workers import map_texts

# Target shingles per block. Each document adds a fixed overhead, which also bounds the documents per block.
BLOCK_SHINGLES = 250_000
_DOCUMENT_COST = "size + 100"
_TEXT_KEY_EXPRS = ("bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash")
_TEXT_KEY = ["doc_id", "text_hash"]
_COMPARISON_SCHEMA = "leader bigint, blocks bigint, doc_id bigint, size bigint, root bigint, joined boolean, with_leader bigint"


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row, with all its columns, per ``find_near_duplicates`` component. Rows with a null id are all kept."""
    components = _group(docs, similarity, BLOCK_SHINGLES)
    keyed_docs = docs.selectExpr(*_TEXT_KEY_EXPRS, "struct(*) AS row")
    duplicate_ids = components.filter("doc_id <> component_id OR n_rows > 1").select(
        "doc_id"
    )
    deduped = keyed_docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    repeated_keys = components.filter("doc_id = component_id AND n_rows > 1").select(
        *_TEXT_KEY
    )
    if not repeated_keys.isEmpty():
        deduped = deduped.union(
            keyed_docs.join(
                broadcast_if_small(repeated_keys), _TEXT_KEY, "left_semi"
            ).dropDuplicates(_TEXT_KEY)
        )
    return deduped.select("row.*")


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``.

    Texts are split on ASCII whitespace with A-Z lowercased, and a text shorter than one shingle becomes a single
    shingle. A text that is null or has no words has an empty shingle set and matches nothing. Rows with a null
    ``doc_id`` are skipped. Rows that share a ``doc_id`` are treated as one document, using the text with the smallest
    hash. Empty input returns no rows. Other columns are ignored. ``block_shingles`` controls the task size and does
    not affect the result.
    """
    return _group(docs, similarity, block_shingles).selectExpr(
        "doc_id", "size AS n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def _group(docs: DataFrame, similarity: Similarity, block_shingles: int) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(*_TEXT_KEY_EXPRS, "text")
    with ScratchSpace(spark, "minhash") as scratch:
        sketches = scratch.keep(_compute_sketches(texts, similarity))
        distinct_sketches = scratch.keep(
            sketches.filter("size > 0")
            .groupBy("fingerprint")
            .agg(F.min(struct("doc_id", "text_hash", "size", "halves")).alias("first"))
            .select("fingerprint", "first.*")
        )
        candidates = scratch.keep(
            _build_candidate_groups(
                distinct_sketches, similarity.halves_per_side, scratch
            )
        )
        candidate_texts = texts.join(
            broadcast_if_small(candidates.select(*_TEXT_KEY)), _TEXT_KEY, "left_semi"
        )
        candidate_texts = scratch.keep(
            candidate_texts.dropDuplicates(_TEXT_KEY).drop("text_hash")
        )
        edges = _find_verified_edges(
            candidates.drop("text_hash"),
            candidate_texts,
            similarity,
            block_shingles,
            scratch,
        )
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "doc_id"
        )
        component_lookup = distinct_sketches.join(components, "doc_id", "left")
        component_lookup = scratch.keep(
            component_lookup.selectExpr(
                "fingerprint", "coalesce(component, doc_id) AS first"
            )
        )
        labelled_docs = salted_join(
            sketches.drop("halves"), component_lookup, "fingerprint", ["doc_id"], "left"
        )
        return ScratchSpace(spark, "near-duplicates").keep(
            labelled_docs.selectExpr(
                "doc_id",
                "text_hash",
                "size",
                "n_rows",
                "coalesce(first, doc_id) AS component_id",
            )
        )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    sketch_fn = partial(minhash.sketch, similarity=similarity)
    sketch_col = map_texts(
        texts.sparkSession, col("text"), sketch_fn, minhash.SKETCH_TYPE
    )
    return (
        texts.select("doc_id", "text_hash", sketch_col.alias("sketch"))
        .groupBy("doc_id")
        .agg(
            F.min(struct("text_hash", "sketch")).alias("chosen"),
            count("*").alias("n_rows"),
        )
        .select("doc_id", "n_rows", "chosen.text_hash", "chosen.sketch.*")
    )


def _build_candidate_groups(
    distinct_sketches: DataFrame, halves_per_side: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``leader``, ``doc_id``, ``text_hash`` and ``size`` for all candidate group members, including leaders.

    A half key that occurs in only one document cannot be part of a shared bucket key, so it is dropped before
    pairing, which leaves most documents with no bucket keys. A bucket's leader is the member with the most frequent
    half keys, which in a cluster of near duplicates is the one closest to the original. Each leader's buckets are
    reassigned to the highest-ranked leader of any bucket it belongs to, so the cluster forms a single group instead
    of many overlapping ones.
    """
    half_keys = distinct_sketches.select(
        "doc_id", posexplode("halves").alias("number", "half")
    )
    shared_half_keys = scratch.keep(
        half_keys.groupBy("half").count().filter("count > 1")
    )
    is_left = col("number") < halves_per_side
    bucket_keys = scratch.keep(
        salted_join(half_keys, shared_half_keys, "half", ["doc_id", "half"])
        .groupBy("doc_id")
        .agg(
            collect_list(when(is_left, col("half"))).alias("lefts"),
            collect_list(when(~is_left, col("half"))).alias("rights"),
            F.sum("count").alias("centrality"),
        )
        .withColumn("left_half", explode("lefts"))
        .withColumn("right_half", explode("rights"))
        .select(
            xxhash64("left_half", "right_half").alias("key"), "doc_id", "centrality"
        )
    )
    leaders = (
        bucket_keys.groupBy("key")
        .agg(
            F.max(struct("centrality", "doc_id")).alias("elected"),
            count("*").alias("members"),
        )
        .filter("members > 1")
    )
    members = salted_join(
        bucket_keys.drop("centrality"), leaders, "key", ["doc_id", "key"]
    ).select("elected", "doc_id")
    members = scratch.keep(
        members.distinct().withColumn("deputy", col("elected.doc_id"))
    )
    parent_leaders = members.groupBy(col("doc_id").alias("deputy")).agg(
        F.max("elected")["doc_id"].alias("leader")
    )
    candidates = salted_join(members, parent_leaders, "deputy", ["doc_id", "deputy"])
    candidates = candidates.selectExpr(
        "leader", "explode(array(doc_id, leader)) AS doc_id"
    ).distinct()
    return candidates.join(
        distinct_sketches.select("doc_id", "text_hash", "size"), "doc_id"
    )


def _find_verified_edges(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    block_shingles: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return (``doc_id``, ``root``) edges that span the connected components within each candidate group."""
    comparisons = []
    while True:
        block_results = scratch.keep(
            _compare_within_tiles(
                _assign_blocks(candidates, block_shingles), texts, similarity
            )
        )
        comparisons.append(block_results)
        large_groups = block_results.filter("blocks > 1")
        if large_groups.filter("NOT joined").isEmpty():
            break
        members = scratch.keep(
            _find_unresolved_members(
                scratch.keep(
                    _filter_by_shared_shingles(large_groups, texts, similarity)
                ),
                similarity,
            )
        )
        next_leaders = scratch.keep(
            _select_next_leaders(members.filter("may_pair"), block_shingles)
        )
        members = _join_on_leader(members, next_leaders, "left")
        comparisons.append(
            _compare_within_tiles(
                _block_pairs(members, block_shingles), texts, similarity
            )
        )
        if next_leaders.isEmpty():
            break
        reassigned = members.filter("may_pair AND heir IS NOT NULL").selectExpr(
            "heir AS leader", "doc_id", "size"
        )
        candidates = scratch.keep(reassigned.distinct())
    return reduce(DataFrame.union, comparisons).select("doc_id", "root")


def _join_on_leader(
    members: DataFrame, leader_attrs: DataFrame, how: str = "inner"
) -> DataFrame:
    return salted_join(members, leader_attrs, "leader", ["doc_id", "leader"], how)


def _assign_blocks(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each candidate group into blocks, replicating the leader to every block."""
    block_counts = candidates.groupBy("leader").agg(
        expr(f"ceil(sum({_DOCUMENT_COST}) / {block_shingles}) AS blocks")
    )
    block_ids_expr = "if(doc_id = leader, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    return _join_on_leader(candidates, block_counts).selectExpr(
        "leader",
        "blocks",
        "doc_id",
        "doc_id = leader AS joined",
        f"explode({block_ids_expr}) AS tile",
    )


def _filter_by_shared_shingles(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add ``shareable``, the number of shingles also found in another member, and drop members with too few to match.

    The filter is exact, and in linear time it eliminates groups whose members share only a boilerplate passage.
    Leaders are also dropped, since every member has already been compared with its leader.
    """

    def hash_shingles(batch: pa.Array) -> pa.Array:
        hashes, offsets = minhash.build_shingle_sets(batch, similarity.shingle_words)
        return to_list_array(hashes.view(np.int64), offsets)

    shingles_col = map_texts(
        members.sparkSession, col("text"), hash_shingles, "array<bigint>"
    )
    unshared_counts = (
        texts.join(members, "doc_id", "left_semi")
        .select("doc_id", shingles_col.alias("shingles"))
        .select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("unshared"))
    )
    return (
        members.filter("doc_id <> leader")
        .join(unshared_counts, "doc_id", "left")
        .withColumn("shareable", expr("size - coalesce(unshared, 0)"))
        .filter(similarity.links(col("shareable"), col("size"), col("shareable")))
    )


def _find_unresolved_members(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return members that may have an edge the within-block comparisons did not find.

    ``may_bridge`` flags both endpoints of a possible edge between a member connected to the leader and an unconnected
    one. ``may_pair`` does the same for two unconnected members. The overlap of two members is at most the first's
    overlap with the leader plus the second's shareable shingles outside the leader. Substituting this bound into the
    similarity threshold gives one term per member, ``inner_term`` and ``outer_term``, whose sum must be non-negative.
    Each member therefore only needs to be checked against its group's maximum terms.
    """
    percent = similarity.percent
    terms = members.selectExpr(
        "*",
        f"{100 + percent} * with_leader - {percent} * size AS inner_term",
        f"{100 + percent} * (shareable - with_leader) - {percent} * size AS outer_term",
    )
    max_terms = terms.groupBy("leader").agg(
        expr("max(inner_term) FILTER (WHERE NOT joined) AS inner_apart"),
        expr("max(outer_term) FILTER (WHERE NOT joined) AS outer_apart"),
        expr("max(outer_term) FILTER (WHERE joined) AS outer_joined"),
    )
    flagged = _join_on_leader(terms, max_terms).selectExpr(
        *("leader", "blocks", "doc_id", "size", "root", "joined"),
        "coalesce(if(joined, inner_apart + outer_term, inner_term + outer_joined) >= 0, false) AS may_bridge",
        "NOT joined AND least(inner_apart + outer_term, inner_term + outer_apart) >= 0 AS may_pair",
    )
    return flagged.filter("may_bridge OR may_pair")


def _select_next_leaders(
    unconnected_members: DataFrame, block_shingles: int
) -> DataFrame:
    """Select the next leader (``heir``) for each group's unconnected members from their largest within-block component.

    A group gets no next leader if those members fill at most two blocks, or more than 7/8 of the group's blocks.
    Groups therefore shrink geometrically with each iteration, and members without a next leader fall back to
    pairwise block comparison.
    """
    components = unconnected_members.groupBy("leader", "blocks", "root").agg(
        expr(f"sum({_DOCUMENT_COST}) AS weight"),
        expr("struct(count(*) AS members, min(doc_id) AS doc_id) AS claim"),
    )
    return (
        components.groupBy("leader", "blocks")
        .agg(
            expr(f"ceil(sum(weight) / {block_shingles}) AS blocks_left"),
            F.max("claim")["doc_id"].alias("heir"),
        )
        .filter("blocks_left > 2 AND 8 * blocks_left <= 7 * blocks")
        .select("leader", "heir")
    )


def _block_pairs(members: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate members to a tile grid: a row per block of unconnected members, a column per block of possible matches."""
    sides = members.selectExpr(
        *("leader", "doc_id", "size", "joined"),
        "may_pair AND heir IS NULL OR may_bridge AND NOT joined AS in_row",
        "may_pair AND heir IS NULL OR may_bridge AND joined AS in_column",
    )
    grid_shapes = sides.groupBy("leader").agg(
        expr(
            f"ceil(sum(if(in_row, {_DOCUMENT_COST}, 0)) / {block_shingles}) AS height"
        ),
        expr(
            f"ceil(sum(if(in_column, {_DOCUMENT_COST}, 0)) / {block_shingles}) AS width"
        ),
    )
    row_expr = "transform(sequence(0, width - 1), across -> pmod(xxhash64(doc_id), height) * width + across)"
    column_expr = "transform(sequence(0, height - 1), down -> down * width + pmod(xxhash64(doc_id), width))"
    tiles_expr = f"array_union(if(in_row, {row_expr}, array()), if(in_column, {column_expr}, array()))"
    grid_members = _join_on_leader(
        sides, grid_shapes.filter("height > 0 AND width > 0")
    )
    return grid_members.selectExpr(
        "leader",
        "height * width AS blocks",
        "doc_id",
        "joined",
        f"explode({tiles_expr}) AS tile",
    )


def _compare_within_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare the members of each tile on their full shingle sets.

    For each member, returns ``root`` (the smallest id in its component within the tile), ``joined`` (whether that
    component is connected to the leader) and ``with_leader`` (the number of shingles shared with the leader, if the
    leader is in the tile).
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        is_connected = tile["joined"].to_numpy()
        shingles, offsets = minhash.build_shingle_sets(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        labels = minhash.label_components(shingles, offsets, is_connected, similarity)
        roots = ids.copy()
        np.minimum.at(roots, labels, ids)
        columns = {
            "size": np.diff(offsets),
            "root": roots[labels],
            "joined": np.isin(labels, labels[is_connected]),
        }
        leader_shingles = shingles[
            np.repeat(ids == tile["leader"].to_numpy(), columns["size"])
        ]
        columns["with_leader"] = minhash.count_shared_shingles(
            shingles, offsets, leader_shingles
        )
        return pa.table(
            {
                "leader": tile["leader"],
                "blocks": tile["blocks"],
                "doc_id": ids,
                **columns,
            }
        )

    # An explicit partition count stops AQE from coalescing partitions that are small but compute-heavy.
    return (
        tiles.join(texts, "doc_id")
        .repartition(get_shuffle_partitions(tiles.sparkSession), "leader", "tile")
        .groupBy("leader", "tile")
        .applyInArrow(compare_tile, _COMPARISON_SCHEMA)
    )
