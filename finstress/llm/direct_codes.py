"""Directly addressable codes: a variable-length integer encoding that supports random access.

Based on Brisaboa, Ladra and Navarro (2013). Each value is split into chunks, least significant bits first. Level 0
holds the first chunk of every value, level 1 the second chunk of the values that need one, and so on. Each level
has a bitmap of continuation bits, and a value's rank (the number of set bits before it) is its index in the next
level. A rank directory stores the rank of every 512th bit.

The encoded form is a sequence of little-endian 64-bit words: the number of levels, the bit width and value count
of each, and then each level's chunks, bitmap and directory. The last level has only chunks. Chunks never cross a
word boundary.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from finstress.llm.ragged import lengths_to_offsets

WORD = np.dtype("<u8")
_WORDS_PER_ENTRY = 8
_BITS_PER_ENTRY = 64 * _WORDS_PER_ENTRY


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit values using the chunk widths that minimise the encoded size."""
    widths = _find_optimal_widths(values)
    header, body = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        body.append(_pack_bits(values & np.uint32((1 << width) - 1), width))
        if level < len(widths):
            high_bits = values >> np.uint32(width)
            has_next = high_bits > 0
            bitmap = np.zeros(
                (-(-len(values) // _BITS_PER_ENTRY), _WORDS_PER_ENTRY), WORD
            )
            bitmap.reshape(-1).view(np.uint8)[: -(-len(values) // 8)] = np.packbits(
                has_next, bitorder="little"
            )
            body += [
                bitmap,
                lengths_to_offsets(
                    np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)
                )[:-1].astype(WORD),
            ]
            values = high_bits[has_next]
    return b"".join(part.tobytes() for part in (np.array(header, WORD), *body))


class _Level(NamedTuple):
    width: int
    size: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        word_idx, slot = np.divmod(indices, 64 // self.width)
        return (self.chunks[word_idx] >> (slot * self.width).astype(WORD)) & np.uint64(
            (1 << self.width) - 1
        )

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices // 64] >> (indices % 64).astype(WORD)) & np.uint64(
            1
        ) == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index, using one directory lookup and a popcount of at most eight words."""
        entry_idx, bit_offset = np.divmod(indices, _BITS_PER_ENTRY)
        mask_widths = np.clip(
            bit_offset[:, None] - 64 * np.arange(_WORDS_PER_ENTRY), 0, 64
        )
        masks = np.array([(1 << bits) - 1 for bits in range(65)], WORD)[mask_widths]
        popcounts = np.bitwise_count(
            self.bitmap.reshape(-1, _WORDS_PER_ENTRY)[entry_idx] & masks
        )
        return self.directory[entry_idx].astype(np.int64) + popcounts.sum(
            axis=1, dtype=np.int64
        )


class DirectCodes:
    """A view over encoded words, which may be memory-mapped. Each call reads only the words it needs."""

    def __init__(self, words: np.ndarray):
        n_levels = int(words[0])
        shapes = words[1 : 1 + 2 * n_levels].reshape(-1, 2).tolist()
        remaining = words[1 + 2 * n_levels :]
        self._levels = []
        for level, (width, size) in enumerate(shapes, start=1):
            n_entries = -(-size // _BITS_PER_ENTRY) if level < n_levels else 0
            *parts, remaining = np.split(
                remaining,
                np.cumsum(
                    [-(-size // (64 // width)), n_entries * _WORDS_PER_ENTRY, n_entries]
                ),
            )
            self._levels.append(_Level(width, size, *parts))

    def __len__(self) -> int:
        return self._levels[0].size

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices, in constant time per value."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= len(self))):
            raise IndexError(f"places must be from 0 to {len(self) - 1}")
        values = np.zeros(len(indices), WORD)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            values[pending] |= level.chunks_at(indices) << np.uint64(shift)
            if level is not self._levels[-1]:
                has_next = level.goes_on(indices)
                pending = pending[has_next]
                indices = level.rank(indices[has_next])
                shift = shift + level.width
        return values.astype(np.uint32)

    def decode(self) -> np.ndarray:
        """Decode all values in order, without rank lookups."""
        high_bits = None
        for level in reversed(self._levels):
            values = _unpack_bits(level.chunks, level.width)[: level.size]
            if high_bits is not None:
                has_next = np.unpackbits(
                    level.bitmap.view(np.uint8), count=level.size, bitorder="little"
                )
                values[np.flatnonzero(has_next.view(bool))] |= high_bits << np.uint32(
                    level.width
                )
            high_bits = values
        return high_bits


def _find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the most compact chunk widths by dynamic programming over each level's start bit, highest first."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        level_size = np.count_nonzero(values >= 1 << low) if low else len(values)
        candidates = []
        for high in range(low + 1, max_bits + 1):
            bits_per_value = 64 / (64 // (high - low)) + (
                1 + 64 / _BITS_PER_ENTRY if high < max_bits else 0
            )
            candidates.append(
                (
                    level_size * bits_per_value + best[high][0],
                    [high - low, *best[high][1]],
                )
            )
        best[low] = min(candidates)
    return best[0][1]


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_word = 64 // width
    words = np.zeros(-(-len(chunks) // chunks_per_word), WORD)
    for slot in range(chunks_per_word):
        slot_chunks = chunks[slot::chunks_per_word].astype(WORD)
        words[: len(slot_chunks)] |= slot_chunks << np.uint64(slot * width)
    return words


def _unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    chunks = np.empty((len(words), 64 // width), np.uint32)
    for slot in range(chunks.shape[1]):
        chunks[:, slot] = (words >> np.uint64(slot * width)) & np.uint64(
            (1 << width) - 1
        )
    return chunks.reshape(-1)
