"""Plan sequence packing from a histogram of piece lengths, following Krell et al. (2021).

The histogram has one count per possible length, so run time and plan size depend on the sequence capacity rather than
the corpus size.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

# Maximum number of candidate ways to split the space left by a long piece between two more pieces.
SPLITS_PER_LENGTH = 24
_FIT_ITERATIONS = 300


class PackingPattern(NamedTuple):
    """A layout of (length, copies) runs of pieces, shared by ``repeats`` sequences."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(
    histogram: np.ndarray,
) -> tuple[list[PackingPattern], list[PackingPattern]]:
    """Return the fitted (completely full) and residual patterns, which together place every piece exactly once.

    ``histogram[n]`` is the number of pieces of length n, and its last index is the capacity. When short pieces are
    scarce, triples consume those needed to fill sequences that hold a piece longer than half the capacity. The fit
    is therefore also run without the triples that lack such a piece, and with pairs only. The plan with the fewest
    sequences is returned.
    """
    patterns = enumerate_patterns(histogram)
    plans = []
    for candidates in (
        patterns,
        patterns[2 * patterns[:, 0] >= len(histogram) - 1],
        patterns[patterns[:, 2] == 0],
    ):
        fitted, residual = _round_repeats(
            candidates, fit_repeats(candidates, histogram), histogram
        )
        plans.append((fitted, pack_best_fit(residual)))
    return min(
        plans, key=lambda plan: sum(pattern.repeats for pattern in plan[0] + plan[1])
    )


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return rows of up to three observed lengths that sum to the capacity, in descending order and zero-padded."""
    capacity = len(histogram) - 1
    rows = [np.zeros((0, 3), np.int64)]
    for longest in np.flatnonzero(histogram).tolist():
        free_space = capacity - longest
        if free_space == 0 or (free_space <= longest and histogram[free_space]):
            rows.append(np.array([[longest, free_space, 0]]))
        middle_lengths = np.arange(
            (free_space + 1) // 2, min(longest, free_space - 1) + 1
        )
        cumulative_pairs = np.cumsum(
            np.minimum(
                histogram[middle_lengths], histogram[free_space - middle_lengths]
            )
        )
        if len(cumulative_pairs) and cumulative_pairs[-1]:
            # Systematic sampling of splits, weighted by the available pieces, with a different phase for each length.
            phase = longest * (math.sqrt(5) - 1) / 2 % 1
            sample_points = (
                (np.arange(SPLITS_PER_LENGTH) + phase)
                / SPLITS_PER_LENGTH
                * cumulative_pairs[-1]
            )
            sampled = np.unique(
                middle_lengths[
                    np.searchsorted(cumulative_pairs, sample_points, side="right")
                ]
            )
            rows.append(
                np.column_stack(
                    (np.full(len(sampled), longest), sampled, free_space - sampled)
                )
            )
    return np.concatenate(rows)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the patterns' repeat counts to the histogram by non-negative least squares.

    Residuals are measured in tokens, which prioritizes long pieces because they are hard to place later. The solver
    is accelerated projected gradient descent, which needs only the three matrix entries of each pattern.
    """
    weights = np.linspace(0, 1, len(histogram)) ** 2
    columns = np.ascontiguousarray(patterns.T)

    def compute_gradient(
        repeats: np.ndarray, target_counts: np.ndarray | int
    ) -> np.ndarray:
        used_counts = sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in columns
        )
        return (weights * (used_counts - target_counts))[columns].sum(axis=0)

    # The row sums of the normal matrix bound the curvature, so these step sizes never overshoot.
    step_sizes = 1 / compute_gradient(np.ones(len(patterns)), 0)
    repeats = lookahead = np.zeros(len(patterns))
    for step in range(_FIT_ITERATIONS):
        next_repeats = np.maximum(
            lookahead - step_sizes * compute_gradient(lookahead, histogram), 0
        )
        repeats, lookahead = next_repeats, next_repeats + step / (step + 3) * (
            next_repeats - repeats
        )
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackingPattern], list[int]]:
    """Round the fitted counts down, then add one to each in order of largest remainder, subject to available pieces."""
    remaining = histogram.tolist()
    allocated = Counter()
    fractional_parts, integer_parts = np.modf(repeats)
    for target_counts, priority in (
        (integer_parts, repeats),
        (np.ceil(fractional_parts), fractional_parts),
    ):
        order = np.argsort(-priority, kind="stable")
        for index in order[target_counts[order] > 0].tolist():
            runs = tuple(Counter(filter(None, patterns[index].tolist())).items())
            count = min(
                int(target_counts[index]),
                *(remaining[length] // copies for length, copies in runs),
            )
            allocated[runs] += count
            for length, copies in runs:
                remaining[length] -= count * copies
    return [
        PackingPattern(runs, count) for runs, count in allocated.items() if count
    ], remaining


def pack_best_fit(histogram: list[int]) -> list[PackingPattern]:
    """Pack pieces using best-fit decreasing, updating all sequences with the same layout at once."""
    capacity = len(histogram) - 1
    # (free_space, runs, repeats), sorted by free space. Start with enough empty sequences that they never run out.
    bins = [(capacity, (), sum(histogram) + 1)]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, runs, repeats = bins.pop(bisect_left(bins, (length,)))
            copies = min(free_space // length, remaining)
            n_filled = min(repeats, remaining // copies)
            insort(
                bins,
                (free_space - copies * length, (*runs, (length, copies)), n_filled),
            )
            if n_filled < repeats:
                insort(bins, (free_space, runs, repeats - n_filled))
            remaining -= n_filled * copies
    return [PackingPattern(runs, repeats) for _, runs, repeats in bins if runs]
