"""Shingling, MinHash LSH half keys, and exact Jaccard comparison of candidate sets within a task."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from finstress.llm.ragged import (
    lengths_to_offsets,
    matrix_to_list_array,
    concat_ranges,
    sum_segments,
)
from finstress.llm.words import hash_words

SKETCH_TYPE = "size bigint, fingerprint binary, halves array<bigint>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH recall settings for near-duplicate detection.

    Two sets of ``shingle_words``-word shingles match if their Jaccard similarity is at least ``percent`` / 100.
    LSH table keys are tensored: each of ``halves_per_side`` left half keys is paired with each right one, so m * m
    tables need only 2 * m half keys of ``hashes_per_half`` minhashes each. The false negative rate is at most
    ``miss_rate`` for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes_per_half: int = 4
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        int_params = (self.shingle_words, self.hashes_per_half, self.percent)
        if min(int_params) < 1 or self.percent > 100 or not 0 < self.miss_rate < 1:
            raise ValueError(f"out of range: {self}")

    @property
    def halves_per_side(self) -> int:
        mismatch_prob = 1 - (self.percent / 100) ** self.hashes_per_half
        return (
            math.ceil(math.log(self.miss_rate / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )

    def links(self, overlap, size, other_size):
        """Check whether sets sharing ``overlap`` shingles meet the threshold. Accepts arrays or Spark columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct 64-bit shingle hashes per text, with offsets. Short texts are padded to one shingle."""
    words = hash_words(texts)
    word_counts = np.diff(words.bounds)
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    starts = lengths_to_offsets(padded_counts)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words.hashes
    sizes = np.maximum(padded_counts - width + 1, 0)
    shingles = _combine_hashes(
        padded[shift : shift + starts[-1]] for shift in range(width)
    )[concat_ranges(starts[:-1], sizes)]

    offsets = lengths_to_offsets(sizes)
    for segment in np.split(shingles, offsets[1:-1]):
        segment.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][sizes > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def sketch(texts: pa.Array, similarity: Similarity) -> pa.Array:
    """Compute each text's shingle set size, 128-bit set fingerprint, and half keys (left followed by right)."""
    shingles, offsets = build_shingle_sets(texts, similarity.shingle_words)
    sizes = np.diff(offsets)
    shape = (similarity.hashes_per_half, 2 * similarity.halves_per_side)
    multipliers = (
        np.random.default_rng(0).integers(2**31, size=shape, dtype=np.uint32) * 2 + 1
    )
    values = shingles.astype(np.uint32)
    non_empty = np.flatnonzero(sizes)
    minhashes = np.zeros((*shape, len(texts)), np.uint64)
    permuted = np.empty_like(values)
    for index, multiplier in np.ndenumerate(multipliers):
        minhashes[index][non_empty] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), offsets[non_empty]
        )
    half_indices = np.broadcast_to(
        np.arange(shape[1], dtype=np.uint64)[:, None], minhashes.shape[1:]
    )
    half_keys = _combine_hashes([half_indices, *minhashes]).view(np.int64).T
    fingerprints = [
        xxhash.xxh3_128_digest(segment.tobytes())
        for segment in np.split(shingles, offsets[1:])[:-1]
    ]
    return pa.StructArray.from_arrays(
        [sizes, pa.array(fingerprints, pa.binary()), matrix_to_list_array(half_keys)],
        ["size", "fingerprint", "halves"],
    )


def count_shared_shingles(
    shingles: np.ndarray, offsets: np.ndarray, query_set: np.ndarray
) -> np.ndarray:
    """Return the size of each set's intersection with ``query_set``, which must be sorted."""
    return sum_segments(
        np.searchsorted(query_set, shingles, "right")
        - np.searchsorted(query_set, shingles),
        offsets,
    )


def label_components(
    shingles: np.ndarray,
    offsets: np.ndarray,
    seed_mask: np.ndarray,
    similarity: Similarity,
) -> np.ndarray:
    """Label connected components by exact Jaccard similarity. Sets in ``seed_mask`` are known to share a component.

    The graph traversal compares each set only with unvisited ones, so a cluster of duplicates costs about one
    comparison per member. Sets with too few shingles that also occur in other sets are pruned without comparison.
    """
    sizes = np.diff(offsets)
    _, codes, frequencies = np.unique(shingles, return_inverse=True, return_counts=True)
    shared_counts = sum_segments(frequencies[codes] > 1, offsets)
    can_match = similarity.links(shared_counts, sizes, shared_counts)
    labels = np.arange(len(sizes))
    in_current = np.zeros(len(frequencies), bool)
    frontier = np.flatnonzero(seed_mask).tolist()
    unvisited = np.flatnonzero(can_match & ~seed_mask)
    labels[seed_mask] = np.argmax(seed_mask)
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        current = frontier.pop()
        max_overlap = np.minimum(shared_counts[unvisited], shared_counts[current])
        candidate_positions = np.flatnonzero(
            similarity.links(max_overlap, sizes[current], sizes[unvisited])
        )
        if not len(candidate_positions):
            continue
        candidates = unvisited[candidate_positions]
        current_codes = codes[offsets[current] : offsets[current + 1]]
        in_current[current_codes] = True
        overlap = sum_segments(
            in_current[codes[concat_ranges(offsets[candidates], sizes[candidates])]],
            lengths_to_offsets(sizes[candidates]),
        )
        in_current[current_codes] = False
        is_match = similarity.links(overlap, sizes[current], sizes[candidates])
        labels[candidates[is_match]] = labels[current]
        frontier += candidates[is_match].tolist()
        unvisited = np.delete(unvisited, candidate_positions[is_match])
    return labels


def _combine_hashes(hash_arrays) -> np.ndarray:
    """Combine arrays of the same shape into an element-wise, order-dependent hash."""
    state = np.uint64(1)
    for hashes in hash_arrays:
        state = (state + hashes) * _HASH_MULTIPLIER
        state ^= state >> np.uint64(32)
    return state
