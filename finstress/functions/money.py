"""Exact, order-independent sums of monetary amounts with no upper limit.

An amount is split into a high part (``bulk``), the nearest multiple of 2^25 dollars, and a remainder in integer
``cents``. Cents are summed as a bigint. The high part, which is 0 except for very large amounts, is summed as a
double: exactly up to about 10^23 dollars, and to sixteen digits beyond that. Both are primitive sums, which Spark
runs several times faster than one high-precision decimal sum.
"""

from __future__ import annotations

from typing import NamedTuple

from finstress.functions import exact

_HIGH_PART_UNIT = 2**25


def has_high_part(amount: str) -> str:
    """Test whether an amount may have a nonzero high part. Parquet statistics can answer this without a row scan."""
    return f"({amount} > {_HIGH_PART_UNIT // 2} OR {amount} < {-_HIGH_PART_UNIT // 2})"


def is_extreme_amount(amount: str) -> str:
    """Test whether a finite amount may cause precision loss in a high-part sum, so subtraction cannot reverse it."""
    return f"({amount} >= 1e18 AND {amount} < double('inf') OR {amount} <= -1e18 AND {amount} > double('-inf'))"


class Money(NamedTuple):
    """SQL expressions for the cents and high part of an amount or total. Either both are null or neither is."""

    cents: str
    bulk: str

    @classmethod
    def of(cls, amount: str) -> Money:
        """Split a dollar amount, rounding to the nearest cent. NaN and infinite values become null."""
        high_part = f"rint({amount} / {_HIGH_PART_UNIT}D) * {_HIGH_PART_UNIT}D"
        sign = f"if({amount} < 0, -1, 1)"
        cents = f"{sign} * floor({sign} * ({amount} - {high_part}) * 100 + 0.5D)"
        return cls(cents, high_part).each(
            f"if(abs({amount}) < double('inf'), {{}}, NULL)"
        )

    @classmethod
    def named(cls, name: str) -> Money:
        """Reference the pair of columns produced by ``columns(name)``."""
        return cls(f"{name}_cents", f"{name}_bulk")

    def columns(self, name: str) -> dict[str, str]:
        """Return the expressions for both parts, keyed by column name."""
        return dict(zip(Money.named(name), self))

    def each(self, template: str) -> Money:
        """Apply a linear SQL template to both parts, such as ``sum({})`` or ``if(is_debit, {}, 0)``."""
        return Money(*(template.replace("{}", f"({part})") for part in self))

    def plus(self, other: Money) -> Money:
        return Money(*(f"({left}) + ({right})" for left, right in zip(self, other)))

    def minus(self, other: Money) -> Money:
        return Money(*(f"({left}) - ({right})" for left, right in zip(self, other)))

    @property
    def total(self) -> Money:
        """The aggregate sum, or null if there are no non-null amounts."""
        return self.each("sum({})")

    @property
    def dollars(self) -> str:
        """The value in dollars as a double; its sign is exact."""
        return f"(({self.bulk}) + ({self.cents}) / 100D)"

    @property
    def exact_cents(self) -> str:
        """The value in cents as a decimal, or null beyond 38 digits."""
        return f"try_add({exact.product(f'({self.bulk}) / {_HIGH_PART_UNIT}D', f'{100 * _HIGH_PART_UNIT}L')}, {self.cents})"


def ratio(numerator: Money, denominator: Money, estimate: str) -> str:
    """Return the ratio of two amounts to four decimals. ``estimate`` is the quotient of their ``dollars`` values."""
    numerator_cents, denominator_cents = (
        f"abs({operand.exact_cents})" for operand in (numerator, denominator)
    )
    basis_points = exact.round_half_up(
        f"abs({estimate}) * {exact.BASIS_POINT_SCALE}",
        lambda twice_midpoint: f"{exact.product(numerator_cents, str(2 * exact.BASIS_POINT_SCALE))} >= {exact.product(denominator_cents, twice_midpoint)}",
    )
    # Skip rounding at magnitudes where a double cannot represent four decimal places.
    return f"if(abs({estimate}) >= 1e12, {estimate}, {exact.from_basis_points(f'signum({estimate}) * {basis_points}')})"
