"""Model coverage reports: excluded transactions, duplicate transactions and users without a current score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from finstress.cluster.scratch import ScratchSpace, checkpoint
from finstress.cluster.skew import join_lookup
from finstress.functions.formulas import with_columns, month_diff, named
from finstress.functions.money import Money
from finstress.operators.staging import (
    AMOUNT,
    HAS_AMOUNT,
    IS_CREDIT,
    IS_DATED,
    IS_DEBIT,
    annotate_transactions,
)

_OUTCOME_IF_STAGED = f"""
    CASE WHEN NOT coalesce({IS_CREDIT} OR {IS_DEBIT}, false) THEN 'unknown_type'
         WHEN NOT {HAS_AMOUNT} THEN 'no_amount'
         WHEN {IS_CREDIT} THEN 'income'
         ELSE 'spend' END"""


def staging_reconciliation(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Count and sum all raw transactions by month and outcome: income, spend or the reason for exclusion."""
    per_user = (
        with_columns(annotate_transactions(transactions), outcome=_OUTCOME_IF_STAGED)
        .groupBy("user_id", "txn_month", "outcome")
        .agg(*named(txn_count="count(*)", **AMOUNT.total.columns("amount")))
        .join(users.select("user_id", *named(is_known="true")), "user_id", "left")
    )
    outcome = "CASE WHEN user_id IS NULL THEN 'no_user_id' WHEN is_known THEN outcome ELSE 'unknown_user' END"
    return (
        with_columns(per_user, outcome=outcome)
        .groupBy("txn_month", "outcome")
        .agg(*named(txn_count="sum(txn_count)", total_amount=AMOUNT.total.dollars))
    )


def double_charges(transactions: DataFrame) -> DataFrame:
    """Find groups of dated transactions that are identical except for their id, with each group's excess amount.

    Scoring does not deduplicate, so a payday loan that was charged twice saturates that component. Only hashes are
    counted over the whole table; the few rows with a duplicate hash are then compared in full.
    """
    content_columns = [
        name for name in transactions.columns if name != "transaction_id"
    ]
    hashed = transactions.filter(IS_DATED).withColumn(
        "_hash", xxhash64(*content_columns)
    )
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates = join_lookup(
        hashed,
        ScratchSpace(transactions.sparkSession, "double-charges").keep(
            duplicate_hashes
        ),
        ["_hash"],
    )
    groups = candidates.groupBy("_hash", *content_columns).agg(
        *named(first_id="min(transaction_id)", copies="count(*)")
    )
    excess = Money.of("amount").each("{} * (copies - 1)").dollars
    return groups.filter("copies > 1").select(
        "first_id", *content_columns, "copies", *named(excess_amount=excess)
    )


def unscored_users(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return users with no transactions in the latest month. They have either no profile or a stale score."""
    activity = (
        transactions.groupBy("user_id")
        .agg(*named(last_month="trunc(max(transaction_date), 'month')"))
        .withColumn("has_transactions", lit(True))
    )
    accounts = checkpoint(
        users.select("user_id", "cohort").join(activity, "user_id", "left")
    )
    status = """CASE WHEN last_month IS NOT NULL THEN 'stale'
                     WHEN has_transactions THEN 'undated_only'
                     ELSE 'no_transactions' END"""
    return (
        accounts.withColumn("newest_month", accounts.agg(F.max("last_month")).scalar())
        .filter("last_month IS NULL OR last_month < newest_month")
        .select(
            "user_id",
            "cohort",
            *named(
                status=status,
                last_month="last_month",
                months_behind=month_diff("last_month", "newest_month"),
            ),
        )
    )
