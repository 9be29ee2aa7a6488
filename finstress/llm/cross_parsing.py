"""Ziv-Merhav (1993) cross parsing: split a text into the longest phrases that occur in a sample text.

The phrase count times the bits needed to encode an offset into the sample estimates the text's cross entropy under
the sample's language. A suffix automaton of the sample checks whether a phrase can be extended in one step per byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from finstress.llm.ragged import lengths_to_offsets, get_bytes_and_offsets, sum_segments

# Parsing is vectorised across all windows in a batch, so phrases cannot span window boundaries.
WINDOW_BYTES = 512

_PADDING, _GAP = 0, ord(" ")
_SYMBOL_OF_BYTE = np.array(
    [byte if byte > 127 or chr(byte).islower() else _GAP for byte in range(256)],
    np.uint8,
)


def normalise_texts(texts: pa.Array) -> list[np.ndarray]:
    """Convert each text to lowercase UTF-8 bytes, collapsing each run of non-letter ASCII into a single space."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    symbols = _SYMBOL_OF_BYTE[data]
    keep_mask = symbols != _GAP
    keep_mask[1:] |= symbols[:-1] != _GAP
    keep_mask[offsets[:-1][np.diff(offsets) > 0]] = True
    return [
        symbols[start:end][keep_mask[start:end]]
        for start, end in zip(offsets, offsets[1:])
    ]


class TextWindows(NamedTuple):
    """Texts split into padded windows, one per column of ``symbols``. ``bounds`` holds the texts' column offsets."""

    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[np.ndarray]) -> TextWindows:
        offsets = lengths_to_offsets([-(-len(text) // WINDOW_BYTES) for text in texts])
        padded = np.full(offsets[-1] * WINDOW_BYTES, _PADDING, np.uint8)
        for start, text in zip(offsets * WINDOW_BYTES, texts):
            padded[start : start + len(text)] = text
        return cls(np.ascontiguousarray(padded.reshape(-1, WINDOW_BYTES).T), offsets)


def build_suffix_automaton(sample: bytes) -> np.ndarray:
    """Return (state, byte, next state) transitions that match exactly the sample's substrings from state 0.

    Uses the online construction of Blumer et al. (1985). An n-byte sample has at most 2n states and 3n transitions.
    """
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for byte in sample:
        new_state, state = len(transitions), last
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = new_state
            state = suffix_links[state]
        if state >= 0:
            target = suffix_links[new_state] = transitions[state][byte]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_links[state]
                suffix_links[target] = suffix_links[new_state] = clone
        last = new_state
    rows = [
        (state, byte, target)
        for state, edges in enumerate(transitions)
        for byte, target in edges.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def count_phrases(transitions: np.ndarray, windows: TextWindows) -> np.ndarray:
    """Count the phrases in each text's greedy parse. A byte missing from the sample counts as its own phrase."""
    table, byte_to_column = _build_transition_table(transitions)
    entries = np.zeros(windows.symbols.shape[1], np.int32)
    phrase_counts = np.zeros_like(entries)
    for symbols in windows.symbols:
        entries = table.take((entries >> 1) + byte_to_column.take(symbols))
        phrase_counts += entries & 1
    return sum_segments(phrase_counts, windows.bounds)


def _build_transition_table(transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a dense transition table that includes restarts on mismatch, and its byte-to-column mapping.

    Each entry is twice the next state's row offset, plus 1 if a new phrase starts. Column 0 is for bytes missing
    from the sample, and column 1 is for padding.
    """
    states, symbols, targets = transitions.T
    alphabet = symbols[states == 0]
    width = len(alphabet) + 2
    byte_to_column = np.zeros(256, np.int32)
    byte_to_column[_PADDING] = 1
    byte_to_column[alphabet] = np.arange(2, width)
    restart_row = np.concatenate(([1, 0], 2 * width * targets[states == 0] + 1)).astype(
        np.int32
    )
    table = np.tile(restart_row, (targets.max(initial=0) + 1, 1))
    table[states, byte_to_column[symbols]] = 2 * width * targets + (states == 0)
    return table.reshape(-1), byte_to_column
