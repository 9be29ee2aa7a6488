"""Stress score expressions: the seven components, their weighted sum, the bands and the intervention priority."""

from __future__ import annotations

from collections.abc import Mapping

from finstress import rules
from finstress.functions import exact
from finstress.functions.formulas import is_in
from finstress.functions.money import Money

# Fixed-point scale: the number of steps in a component at its cap. Six components always have integer step counts.
MAX_COMPONENT_STEPS = 60_000

# Those six are capped at: spend of 1.5 times income, an income coefficient of variation of 0.5, two consecutive
# income drops, two payday loans, 25% of spend withdrawn as cash, and 40% of spend on weekends.
_UNCAPPED_STEPS = {
    "spend_pressure": f"4 * {exact.to_basis_points('spend_to_income_ratio')}",
    "income_irregular": f"12 * {exact.to_basis_points('income_cv')}",
    "income_shock": "48000L * income_drop_flag + 12000L * consecutive_low_income",
    "payday_dependency": "30000L * payday_loan_count",
    "atm_dependency": f"24 * {exact.to_basis_points('atm_cash_ratio')}",
    "impulse_spend": f"15 * {exact.to_basis_points('weekend_spend_share')}",
}

# The seventh is capped at 20% of spend. That ratio is never rounded, so its step count can be fractional.
EXPOSURE = "high_risk_exposure"


def steps(component: str) -> str:
    """Return the name of the intermediate column that holds a component's step count."""
    return f"_steps_{component}"


# Intermediate columns with the exact value of each component, derived from the income signal columns.
# ``least`` skips nulls, so missing values must be coalesced to 0 before capping or they would get the maximum score.
EXACT_COMPONENTS = {
    **{
        steps(name): f"least({MAX_COMPONENT_STEPS}, coalesce({expr}, 0))"
        for name, expr in _UNCAPPED_STEPS.items()
    },
    "_exposure": "least(1, coalesce(5 * try_divide(high_risk_spend, monthly_spend), 0)) + 0D",
    **Money.of("high_risk_spend").columns("_risky"),
    **Money.of("monthly_spend").columns("_spend"),
}


def component_value(component: str) -> str:
    """Return a component as a double capped at 1. Requires the ``EXACT_COMPONENTS`` columns."""
    return (
        "_exposure"
        if component == EXPOSURE
        else f"{steps(component)} / {MAX_COMPONENT_STEPS}"
    )


def weighted_basis_points(weights: Mapping[str, int | str]) -> str:
    """Return the rounded weighted sum of components in basis points. Requires the ``EXACT_COMPONENTS`` columns.

    Weights are percentages, given as integers or integer expressions. Components without a weight are excluded.
    """
    half_steps = [
        (
            _exposure_half_steps(weight)
            if name == EXPOSURE
            else f"2D * {weight} * {steps(name)}"
        )
        for name, weight in weights.items()
    ]
    return exact.rounded_quotient(
        " + ".join(half_steps),
        str(2 * 100 * MAX_COMPONENT_STEPS // exact.BASIS_POINT_SCALE),
    )


def _exposure_half_steps(weight: int | str) -> str:
    """Return weighted exposure in half steps, counting any fractional step as one half.

    Rounding ties only occur at integer steps, so this does not change how the sum rounds. When the estimate is close
    to an integer step, exact cents determine whether the exposure is above or below it.
    """
    estimate = f"_exposure * {weight} * {MAX_COMPONENT_STEPS}"
    nearest_step = f"rint({estimate})"
    high_risk_spend = Money.named("_risky")
    spend = Money.named("_spend")
    is_zero_or_capped = f"_exposure = 0 OR try_divide({high_risk_spend.dollars}, {spend.dollars}) > 0.21"
    capped_cents = f"least({exact.product(high_risk_spend.exact_cents, f'5 * signum({spend.dollars})')}, abs({spend.exact_cents}))"
    operands = exact.product(
        capped_cents, f"{MAX_COMPONENT_STEPS}L * {weight}"
    ), exact.product(f"abs({spend.exact_cents})", nearest_step)
    exact_sign = exact.without_codegen(
        f"signum(try_subtract({operands[0]}, {operands[1]}))"
    )
    residual_sign = f"""CASE WHEN {is_zero_or_capped} THEN 0
                    WHEN abs({estimate} - {nearest_step}) > 1e-13 * abs({nearest_step}) THEN signum({estimate} - {nearest_step})
                    ELSE coalesce({exact_sign}, 0) END"""
    return f"2 * {nearest_step} + {residual_sign}"


def stress_band(score: str) -> str:
    """Map a score to its stress band; a null score maps to LOW."""
    cases = " ".join(
        f"WHEN {score} >= {threshold}D THEN '{band}'"
        for band, threshold in rules.BAND_THRESHOLDS.items()
    )
    return f"CASE {cases} ELSE '{rules.BANDS[-1]}' END"


def is_at_risk(band: str) -> str:
    """Test whether a band is one of the at-risk bands."""
    return is_in(band, rules.AT_RISK_BANDS)


# Profile metrics derived from the current score and lifetime counts; null if there are no active months. The
# priority is 50% current score, 30% unrounded persistence and 20% payday loan count, capped at five.
PRIORITY_MEASURES = {
    "stress_persistence_rate": exact.share("high_stress_months", "active_months"),
    "intervention_priority": exact.mean(
        f"({exact.to_basis_points('current_stress_score')} + 800 * least(total_payday_loans, 5)) * active_months"
        " + 6000 * high_stress_months",
        "2 * active_months",
    ),
}
