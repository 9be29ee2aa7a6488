"""Monthly income and spend per user.

This is the only scoring step that reads individual transactions. It aggregates before any shuffle or join, so
even a skewed account with a third of all rows emits just one row per month from each input split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from finstress.functions.formulas import with_columns, named
from finstress.functions.money import Money
from finstress.operators.staging import (
    AMOUNT,
    HAS_AMOUNT,
    IS_CREDIT,
    IS_DEBIT,
    IS_HIGH_RISK,
    IS_PAYDAY_LOAN,
    annotate_transactions,
    join_users,
)

USER_MONTH = ("user_id", "txn_month")

# The only transaction columns that scoring reads.
SCORED_COLUMNS = (
    "user_id",
    "transaction_date",
    "category",
    "amount",
    "transaction_type",
)

# Filter conditions that select the transactions for each measure.
_AMOUNT_CONDITIONS = {
    "monthly_income": IS_CREDIT,
    "monthly_spend": IS_DEBIT,
    "high_risk_spend": IS_HIGH_RISK,
    "weekend_spend": f"{IS_DEBIT} AND weekday(transaction_date) >= 5",
    "atm_spend": "category = 'atm_cash'",
}
_COUNT_CONDITIONS = {
    "income_events": IS_CREDIT,
    "payday_loan_count": IS_PAYDAY_LOAN,
    "txn_count": "true",
}
EXACT_AMOUNT_COLUMNS = tuple(
    column for name in _AMOUNT_CONDITIONS for column in Money.named(name)
)

# Each transaction's contribution to the monthly totals. Non-null amounts are also counted, so that a total can
# revert to null when its last amount is retracted. Spark prunes those counts wherever totals are not stored.
_SUM_INPUT_EXPRS = {
    **{
        column: expr
        for name, condition in _AMOUNT_CONDITIONS.items()
        for column, expr in AMOUNT.each(f"if({condition}, {{}}, NULL)")
        .columns(name)
        .items()
    },
    **{
        f"{name}_amounts": f"if({condition} AND {HAS_AMOUNT}, 1, 0)"
        for name, condition in _AMOUNT_CONDITIONS.items()
    },
    **{name: f"if({condition}, 1, 0)" for name, condition in _COUNT_CONDITIONS.items()},
}

CASHFLOW_COLUMNS = (
    *USER_MONTH,
    "cohort",
    "state",
    "monthly_income",
    "income_events",
    "monthly_spend",
    "high_risk_spend",
    "payday_loan_count",
    "weekend_spend",
    "atm_spend",
)


def monthly_cashflow(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per known user and active month. Undated transactions are grouped under a null month."""
    return compute_exact_cashflow(transactions, users).drop(*EXACT_AMOUNT_COLUMNS)


def compute_exact_cashflow(
    transactions: DataFrame, users: DataFrame, **extra_aggregates: str
) -> DataFrame:
    """Compute monthly cash flow, including the ``EXACT_AMOUNT_COLUMNS`` needed for scoring.

    Extra aggregates over the annotated transactions are computed in the same scan and passed through scoring.
    """
    return cashflow_from_totals(
        aggregate_monthly_totals(transactions, **extra_aggregates),
        users,
        *extra_aggregates,
    )


def aggregate_monthly_totals(
    transactions: DataFrame, **extra_aggregates: str
) -> DataFrame:
    """Aggregate exact totals per user id and month, including unknown users. Also supports streaming input."""
    sum_exprs = {name: f"sum({expr})" for name, expr in _SUM_INPUT_EXPRS.items()}
    with_user_id = annotate_transactions(transactions).filter("user_id IS NOT NULL")
    return with_user_id.groupBy(*USER_MONTH).agg(
        *named(**sum_exprs, **extra_aggregates)
    )


def adjust_totals(
    totals: DataFrame,
    added: DataFrame,
    removed: DataFrame,
    partitioner: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Incrementally update monthly totals with added and removed transactions, dropping months left empty.

    If ``partitioner`` co-partitions the monthly deltas with the totals, the totals are not shuffled.
    """
    reversals = with_columns(
        aggregate_monthly_totals(removed),
        **{name: f"-{name}" for name in _SUM_INPUT_EXPRS},
    )
    sum_exprs = {name: f"sum({name})" for name in _SUM_INPUT_EXPRS}
    sum_exprs |= {
        column: f"if(sum({name}_amounts) > 0, sum({column}), NULL)"
        for name in _AMOUNT_CONDITIONS
        for column in Money.named(name)
    }
    deltas = aggregate_monthly_totals(added).unionByName(reversals)
    combined = totals.unionByName(partitioner(deltas) if partitioner else deltas)
    return (
        combined.groupBy(*USER_MONTH).agg(*named(**sum_exprs)).filter("txn_count > 0")
    )


def cashflow_from_totals(
    totals: DataFrame, users: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the monthly totals of known users, both in dollars and as ``EXACT_AMOUNT_COLUMNS``."""
    # Convert to dollars after the join, so that each total is shuffled in only one representation.
    known_user_totals = join_users(totals, users, "cohort", "state")
    in_dollars = with_columns(
        known_user_totals,
        **{name: Money.named(name).dollars for name in _AMOUNT_CONDITIONS},
    )
    return in_dollars.select(*CASHFLOW_COLUMNS, *extra_columns, *EXACT_AMOUNT_COLUMNS)
