"""Income volatility, income shocks and spend shares per user and month."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame

from finstress import rules
from finstress.functions import exact
from finstress.functions.formulas import with_columns, project
from finstress.functions.money import Money, ratio

# A user has at most one row per calendar month, so window partitions stay small regardless of transaction volume.
USER_WINDOW_SPEC = "PARTITION BY user_id ORDER BY txn_month NULLS LAST"
CUMULATIVE_WINDOW = f"OVER ({USER_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"

_TOTALS = (
    "monthly_income",
    "monthly_spend",
    "high_risk_spend",
    "weekend_spend",
    "atm_spend",
)
_RATIOS = {
    "spend_to_income_ratio": ("monthly_spend", "monthly_income"),
    "weekend_spend_share": ("weekend_spend", "monthly_spend"),
    "atm_cash_ratio": ("atm_spend", "monthly_spend"),
}


def income_signals(cashflow: DataFrame) -> DataFrame:
    """Add signal columns to monthly cash flow. Window frames span three active months, skipping missing months.

    Signals are computed from the exact component columns of each total when the input includes them.
    """
    part_exprs = {
        column: expr
        for name in _TOTALS
        for column, expr in Money.of(name).columns(name).items()
    }
    df = with_columns(
        cashflow,
        **{
            column: expr
            for column, expr in part_exprs.items()
            if column not in cashflow.columns
        },
    )
    df = with_columns(
        df,
        **{
            f"_{name}": f"try_divide({numerator}, {denominator})"
            for name, (numerator, denominator) in _RATIOS.items()
        },
    )
    df = with_columns(
        df,
        **{
            f"_{name}": ratio(*map(Money.named, operands), f"_{name}")
            for name, operands in _RATIOS.items()
        },
    )

    # Totals indexed by lag, where 0 is the current month.
    income, income_lag_exprs = _build_lags("monthly_income", 3)
    spend, spend_lag_exprs = _build_lags("monthly_spend", 2)
    recent = income[:3]
    previous = income[1:]
    total = Money.named("_total")
    df = with_columns(df, **income_lag_exprs, **spend_lag_exprs)
    df = with_columns(
        df,
        **_sum_amounts(recent).columns("_total"),
        _months=_count_non_null(recent),
        _deviation=_sample_stddev(recent),
    )
    df = with_columns(
        df,
        _cv_estimate=f"try_divide(_deviation, abs({total.dollars})) * _months * {exact.BASIS_POINT_SCALE}",
    )
    cv_basis_points = exact.round_sqrt(
        "_cv_estimate",
        numerator=[
            f"_months * {exact.BASIS_POINT_SCALE**2}",
            _exact_sum_squared_differences(recent),
        ],
        denominator=["_months - 1", total.exact_cents, total.exact_cents],
    )
    return project(
        df,
        *(name for name in cashflow.columns if name not in part_exprs),
        income_stddev_3m="_deviation",
        income_avg_3m=f"try_divide({total.dollars}, _months)",
        spend_stddev_3m=_sample_stddev(spend),
        income_mom_delta=income[0].minus(income[1]).dollars,
        spend_mom_delta=spend[0].minus(spend[1]).dollars,
        income_2m_ago=income[2].dollars,
        spend_to_income_ratio="_spend_to_income_ratio",
        income_cv=exact.from_basis_points(
            f"signum({total.dollars}) * {cv_basis_points}"
        ),
        income_drop_flag=f"if({_is_income_drop(recent)}, 1, 0)",
        consecutive_low_income=f"if({_is_income_drop(recent)} AND {_is_income_drop(previous)}, 1, 0)",
        weekend_spend_share="_weekend_spend_share",
        atm_cash_ratio="_atm_cash_ratio",
    )


def _build_lags(name: str, months: int) -> tuple[list[Money], dict[str, str]]:
    """Return the current and lagged values of a total, and the window expressions that compute the lags."""
    totals, lag_exprs = [Money.named(name)], {}
    for offset in range(1, months + 1):
        totals.append(Money.named(f"_{name}_{offset}"))
        lag_exprs |= (
            totals[0]
            .each(f"lag({{}}, {offset}) OVER ({USER_WINDOW_SPEC})")
            .columns(f"_{name}_{offset}")
        )
    return totals, lag_exprs


def _sum_amounts(values: Sequence[Money]) -> Money:
    return reduce(Money.plus, (value.each("coalesce({}, 0)") for value in values))


def _count_non_null(values: Sequence[Money]) -> str:
    return "(" + " + ".join(f"int({value.cents} IS NOT NULL)" for value in values) + ")"


def _pairwise_differences(values: Sequence[Money]) -> list[Money]:
    return [a.minus(b).each("coalesce({}, 0)") for a, b in combinations(values, 2)]


def _sample_stddev(values: Sequence[Money]) -> str:
    """Compute the sample standard deviation from pairwise differences, so equal values give exactly 0."""
    norm = reduce(
        lambda left, right: f"hypot({left}, {right})",
        (diff.dollars for diff in _pairwise_differences(values)),
    )
    return f"try_divide({norm}, sqrt({_count_non_null(values)} * ({_count_non_null(values)} - 1)))"


def _exact_sum_squared_differences(values: Sequence[Money]) -> str:
    squares = (
        exact.product(diff.exact_cents, diff.exact_cents)
        for diff in _pairwise_differences(values)
    )
    return reduce(lambda left, right: f"try_add({left}, {right})", squares)


def _is_income_drop(incomes: Sequence[Money]) -> str:
    """Build a predicate for the first income being below ``INCOME_DROP_SHARE`` of the mean, which includes it."""
    share = rules.INCOME_DROP_SHARE
    scaled_income = incomes[0].each(
        f"{{}} * {_count_non_null(incomes)} * {share.denominator}"
    )
    return f"{scaled_income.minus(_sum_amounts(incomes).each(f'{{}} * {share.numerator}')).dollars} < 0"
