"""Staging: calendar keys, flags and user attributes for each transaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from finstress import rules
from finstress.cluster.skew import join_lookup
from finstress.functions.formulas import with_columns, is_in
from finstress.functions.money import Money

IS_CREDIT = "transaction_type = 'credit'"
IS_DEBIT = "transaction_type = 'debit'"
IS_HIGH_RISK = "is_high_risk = 1"
IS_PAYDAY_LOAN = "category = 'payday_loan'"
IS_DATED = "transaction_date IS NOT NULL"

# The exact amount of an annotated transaction.
AMOUNT = Money.named("amount")
HAS_AMOUNT = f"{AMOUNT.cents} IS NOT NULL"

STAGED_COLUMNS = (
    "transaction_id",
    "user_id",
    "transaction_date",
    "txn_month",
    "txn_week",
    "day_of_week",
    "merchant_name",
    "category",
    "amount",
    "transaction_type",
    "channel",
    "is_stress_period",
    "is_income",
    "is_high_risk",
    "cohort",
    "state",
    "age",
    "declared_income",
)
USER_ATTRIBUTES = ("cohort", "state", "age", "declared_income")


def annotate_transactions(transactions: DataFrame) -> DataFrame:
    """Add row-level derived columns: calendar keys, flags and the exact ``AMOUNT``.

    Weeks start on Monday, and weekdays run from 0 for Sunday to 6 for Saturday.
    """
    return with_columns(
        transactions,
        txn_month="trunc(transaction_date, 'month')",
        txn_week="trunc(transaction_date, 'week')",
        day_of_week="dayofweek(transaction_date) - 1L",
        is_income=f"if({IS_CREDIT}, 1, 0)",
        is_high_risk=f"if({is_in('category', rules.HIGH_RISK_CATEGORIES)}, 1, 0)",
        **Money.of("amount").columns("amount"),
    )


def join_users(totals: DataFrame, users: DataFrame, *attributes: str) -> DataFrame:
    """Inner join to the user table and add the given attributes.

    Intended for input that is already aggregated per user, so the join key is not skewed. The user table grows
    with the data, so there is no broadcast hint; Spark broadcasts it only while it is small.
    """
    return totals.join(_select_user_attributes(users, attributes), "user_id")


def stage_transactions(
    transactions: DataFrame,
    users: DataFrame,
    row_id: str = "transaction_id",
    on_demand: bool = False,
) -> DataFrame:
    """Return one staged row per transaction of a known user, with ``row_id`` as the first column.

    ``on_demand`` returns the same rows, but shuffles them only when a query reads the user attributes.
    """
    user_attributes = _select_user_attributes(users, USER_ATTRIBUTES)
    staged = annotate_transactions(
        join_lookup(
            transactions,
            user_attributes,
            ["user_id"],
            row_id=row_id,
            on_demand=on_demand,
        )
    )
    return staged.select(*dict.fromkeys([row_id, *STAGED_COLUMNS]))


def _select_user_attributes(users: DataFrame, attributes: Sequence[str]) -> DataFrame:
    return users.withColumnRenamed("avg_monthly_income", "declared_income").select(
        "user_id", *attributes
    )
