"""Scoring helpers for ad hoc queries.

Each returns an expression string for ``F.expr`` or ``selectExpr`` and can be registered as a SQL function. Spark
inlines SQL functions, so there is no per-row Python overhead.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from finstress import rules
from finstress.functions import exact
from finstress.functions.scoring import stress_band


def composite_stress_score(*components: str) -> str:
    """Return the rounded weighted sum of the seven components, given in their standard order.

    Components such as 1/6 are inexact as doubles. The inner rounding removes that error before it can break a tie.
    """
    terms = zip(rules.STANDARD_WEIGHTS.values(), components, strict=True)
    weighted_sum = " + ".join(
        f"{weight} * double({component})" for weight, component in terms
    )
    return f"round(round(({weighted_sum}) / 100, 14), 4)"


def safe_ratio(numerator: str, denominator: str, decimals: int | str = 4) -> str:
    """Return the quotient rounded half away from zero, or null for a null operand or a zero divisor.

    Operands of any magnitude are interpreted by their printed decimal representation, so 1.005 is a tie at two
    decimal places even though its binary value is not.
    """
    quotient = f"try_divide(double({numerator}), double({denominator}))"
    scale = f"pow(10, {decimals})"
    (num_mantissa, num_exponent), (den_mantissa, den_exponent) = map(
        _mantissa_and_exponent, (numerator, denominator)
    )
    multiplier = f"'2' || repeat('0', {num_exponent} - {den_exponent} + {decimals} + 1)"
    rounded_units = exact.round_half_up(
        f"abs({quotient}) * {scale}",
        lambda twice_midpoint: f"{exact.product(num_mantissa, multiplier)} >= {exact.product(den_mantissa, twice_midpoint, '10')}",
    )
    # Once the scaled value reaches 2^53, a double has no fractional digits to round.
    return f"if(abs({quotient}) * {scale} >= {2**53}D, {quotient}, signum({quotient}) * {rounded_units} / {scale} + 0D)"


def _mantissa_and_exponent(number: str) -> tuple[str, str]:
    """Return the first 17 significant digits of a number's absolute value as a string, and its base-10 exponent."""
    formatted = f"format_string('%.16e', abs(double({number})))"
    return (
        f"replace(left({formatted}, 18), '.')",
        f"try_cast(substr({formatted}, 20) AS INT)",
    )


def register_sql_helpers(spark: SparkSession) -> None:
    """Register ``stress_band``, ``composite_stress_score`` and ``safe_ratio`` as temporary SQL functions."""
    components = ", ".join(f"{name} DOUBLE" for name in rules.COMPONENTS)
    operands = "numerator DOUBLE, denominator DOUBLE, decimals INT DEFAULT 4"
    definitions = {
        "stress_band(score DOUBLE) RETURNS STRING": stress_band("score"),
        f"composite_stress_score({components}) RETURNS DOUBLE": composite_stress_score(
            *rules.COMPONENTS
        ),
        f"safe_ratio({operands}) RETURNS DOUBLE": safe_ratio(
            "numerator", "denominator", "decimals"
        ),
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
