"""Exact, overflow-safe rounding.

Floating-point sums depend on row order, and about one score in twenty is an exact rounding tie. Four-decimal values
are therefore represented as integer basis points (ten-thousandths). These integers are stored in doubles, which sum
exactly up to 2^53 and beyond that lose only digits that a double result could not represent anyway.

Every function takes and returns SQL expression strings. All rounding is half away from zero.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

BASIS_POINT_SCALE = 10_000


def to_basis_points(value: str) -> str:
    """Convert a value already rounded to four decimals to integer basis points."""
    return f"rint({value} * {BASIS_POINT_SCALE})"


def from_basis_points(basis_points: str) -> str:
    """Convert integer basis points to a four-decimal value, normalizing negative zero."""
    return f"(({basis_points}) / {BASIS_POINT_SCALE}D + 0D)"


def wide(value: str) -> str:
    """Cast an integer to a decimal, or null beyond 38 digits. Slow, so only used to resolve near-ties in rounding."""
    return f"try_cast({value} AS DECIMAL(38, 0))"


def product(*factors: str) -> str:
    """Return the exact product of integers, or null beyond 38 digits."""
    return reduce(
        lambda left, right: f"try_multiply({left}, {right})", map(wide, factors)
    )


def without_codegen(expr: str) -> str:
    """Wrap a long, rarely evaluated expression in a lambda so it is interpreted and does not bloat generated code."""
    return f"transform(array(0), unused -> {expr})[0]"


def rounded_quotient(numerator: str, denominator: str, scale: int = 1) -> str:
    """Round ``scale`` times the quotient of two integers to the nearest integer; null for a zero divisor.

    Double division is correctly rounded, so ties are preserved, and one unit in the last place (ULP) moves them
    away from zero. No other quotient is that close to a tie while the scaled numerator is below 2^50.
    """
    return (
        f"rint(try_divide({scale}D * ({numerator}), {denominator}) * {1 + 2**-52!r}D)"
    )


def share(count: str, total: str) -> str:
    """Return ``count`` as a fraction of ``total``, rounded to four decimals."""
    return from_basis_points(rounded_quotient(count, total, BASIS_POINT_SCALE))


def percentage(count: str, total: str) -> str:
    """Return ``count`` as a percentage of ``total``, rounded to two decimals."""
    return f"({rounded_quotient(count, total, BASIS_POINT_SCALE)} / 100D)"


def mean(total_basis_points: str, count: str) -> str:
    """Compute a four-decimal mean from a total in basis points and a count."""
    return from_basis_points(rounded_quotient(total_basis_points, count))


def average(column: str) -> str:
    """Aggregate the non-null values of a four-decimal column into a mean rounded to four decimals."""
    return mean(f"sum({to_basis_points(column)})", f"count({column})")


def unrounded_average(column: str) -> str:
    """Aggregate like ``average``, without rounding. Unlike ``avg``, the result does not depend on row order."""
    return f"try_divide(sum({to_basis_points(column)}), count({column}) * {BASIS_POINT_SCALE})"


def round_half_up(estimate: str, reaches_midpoint: Callable[[str], str]) -> str:
    """Round a non-negative value, approximated by the double ``estimate``, to the nearest integer.

    The estimate is rounded directly unless it is close to a tie. In that case ``reaches_midpoint`` receives twice the
    midpoint (an odd integer) and uses integer arithmetic to test whether the value is at or above the midpoint. If
    that overflows, a value indistinguishable from the midpoint in double precision is treated as a tie.
    """
    midpoint = f"(rint({estimate} - 0.5D) + 0.5D)"
    rounds_up = f"coalesce({without_codegen(reaches_midpoint(f'2 * {midpoint}'))}, {estimate} * (1 + 1e-15) >= {midpoint})"
    is_near_tie = f"abs({estimate} - {midpoint}) < 1e-13 * {midpoint}"
    return f"if({is_near_tie}, {midpoint} + if({rounds_up}, 0.5D, -0.5D), rint({estimate}))"


def round_sqrt(
    estimate: str, numerator: Sequence[str], denominator: Sequence[str]
) -> str:
    """Apply ``round_half_up`` to the square root of a fraction whose terms are given as integer factors."""
    return round_half_up(
        estimate,
        lambda twice_midpoint: f"{product('4', *numerator)} >= {product(twice_midpoint, twice_midpoint, *denominator)}",
    )
