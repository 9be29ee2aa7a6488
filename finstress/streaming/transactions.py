"""Streaming metrics over new transactions, for the users in a source folder.

Rows can arrive months late and none may be dropped, so these jobs set no watermark. Each job pre-aggregates
its batches before joining the user table, which avoids data skew from high-volume pooled accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from finstress.cluster.ranking import get_top_rows_per_group
from finstress.cluster.scratch import ScratchSpace
from finstress.functions.formulas import with_columns, named
from finstress.functions.money import Money
from finstress.operators.cashflow import (
    CASHFLOW_COLUMNS,
    EXACT_AMOUNT_COLUMNS,
    USER_MONTH,
    cashflow_from_totals,
    aggregate_monthly_totals,
)
from finstress.operators.staging import (
    AMOUNT,
    IS_DATED,
    IS_DEBIT,
    IS_PAYDAY_LOAN,
    annotate_transactions,
    join_users,
)
from finstress.operators.velocity import (
    VELOCITY_MEASURES,
    VELOCITY_TERMS,
    add_rolling_measures,
)
from finstress.plans.incremental import MONTHS_PER_USER
from finstress.rules import LONG_WINDOW_SIZE, SHORT_WINDOW_SIZE
from finstress.sources.tables import read_source
from finstress.sources.warehouse import Warehouse
from finstress.streaming.sink import WarehouseSink

CASHFLOW = "monthly_cashflow"
PAYDAY_ALERTS = "payday_alerts"
COHORT_SPEND = "cohort_spend_7d"
VELOCITY = "current_velocity"
_RECENT = "recent_transactions"

# The payday component of the score saturates at this many loans in a month.
ALERT_LOANS = 2


def start_monthly_cashflow(
    transactions: DataFrame, source: str, sink: WarehouseSink
) -> StreamingQuery:
    """Keep ``CASHFLOW`` in sync with the batch model by upserting the user-months each micro-batch changes.

    The changed totals are bucketed to match the table before being joined to the users and the stored rows.
    """
    users = read_source(transactions.sparkSession, source, "raw_users")

    def write_batch(
        warehouse: Warehouse, changed_totals: DataFrame, scratch: ScratchSpace
    ) -> None:
        expected_rows = (
            0 if CASHFLOW in warehouse.tables else MONTHS_PER_USER * users.count()
        )
        buckets = warehouse.buckets_after(CASHFLOW, "user_id", expected_rows)
        required_columns = [
            name
            for name in changed_totals.columns
            if name in (*CASHFLOW_COLUMNS, *EXACT_AMOUNT_COLUMNS)
        ]
        totals = scratch.keep_bucketed(
            changed_totals.select(*required_columns), buckets, "user_id"
        )
        updates = cashflow_from_totals(totals, users).drop(*EXACT_AMOUNT_COLUMNS)
        if CASHFLOW in warehouse.tables:
            warehouse.update(
                CASHFLOW, USER_MONTH, scratch.keep_bucketed(updates, buckets, "user_id")
            )
        else:
            warehouse.replace_by_key(CASHFLOW, updates, "user_id", expected_rows)

    return sink.start(aggregate_monthly_totals(transactions), write_batch, "update")


def start_payday_alerts(
    transactions: DataFrame, source: str, sink: WarehouseSink
) -> StreamingQuery:
    """Append one row to ``PAYDAY_ALERTS`` in the batch containing a user's second payday loan of a month."""
    users = read_source(transactions.sparkSession, source, "raw_users")
    loans = annotate_transactions(
        transactions.filter(f"{IS_DATED} AND {IS_PAYDAY_LOAN}")
    )
    repeat_borrowers = (
        loans.groupBy(*USER_MONTH)
        .count()
        .filter(f"count >= {ALERT_LOANS}")
        .drop("count")
    )

    def write_batch(
        warehouse: Warehouse, borrowers: DataFrame, scratch: ScratchSpace
    ) -> None:
        new_alerts = scratch.keep(borrowers)
        if PAYDAY_ALERTS in warehouse.tables:
            new_alerts = new_alerts.join(
                warehouse.table(PAYDAY_ALERTS, only=new_alerts),
                list(USER_MONTH),
                "left_anti",
            )
        warehouse.append(
            PAYDAY_ALERTS, join_users(new_alerts, users, "cohort", "state")
        )

    return sink.start(repeat_borrowers, write_batch, "update")


def start_cohort_spend(
    transactions: DataFrame, source: str, sink: WarehouseSink
) -> StreamingQuery:
    """Maintain ``COHORT_SPEND``: each cohort's spend over sliding seven-day windows.

    Each batch is aggregated by cohort and day, exploded into the seven windows containing that day, and then
    added to the stored window totals.
    """
    users = read_source(transactions.sparkSession, source, "raw_users")
    window_keys = ["cohort", "last_day"]
    metric_exprs = {
        "txn_count": "1",
        **AMOUNT.each("coalesce({}, 0)").columns("spend"),
        **AMOUNT.each("coalesce(is_high_risk * {}, 0)").columns("high_risk_spend"),
    }
    sum_exprs = {name: f"sum({name})" for name in metric_exprs}
    debits = annotate_transactions(transactions.filter(f"{IS_DATED} AND {IS_DEBIT}"))
    debits = debits.select("user_id", "transaction_date", *named(**metric_exprs))

    def write_batch(warehouse: Warehouse, batch: DataFrame, _: ScratchSpace) -> None:
        user_daily = batch.groupBy("user_id", "transaction_date").agg(
            *named(**sum_exprs)
        )
        cohort_daily = (
            join_users(user_daily, users, "cohort")
            .groupBy("cohort", "transaction_date")
            .agg(*named(**sum_exprs))
        )
        exploded = with_columns(
            cohort_daily, ahead=f"explode(sequence(0, {SHORT_WINDOW_SIZE - 1}))"
        )
        windows = with_columns(exploded, last_day="date_add(transaction_date, ahead)")
        if COHORT_SPEND in warehouse.tables:
            windows = windows.unionByName(
                warehouse.table(COHORT_SPEND), allowMissingColumns=True
            )
        dollar_exprs = {
            name: Money.named(name).dollars for name in ("spend", "high_risk_spend")
        }
        warehouse.replace(
            COHORT_SPEND,
            with_columns(
                windows.groupBy(*window_keys).agg(*named(**sum_exprs)), **dollar_exprs
            ),
        )

    return sink.start(debits, write_batch)


def start_spend_velocity(
    transactions: DataFrame, source: str, sink: WarehouseSink
) -> StreamingQuery:
    """Maintain ``VELOCITY``: the spend velocity at each user's latest transaction by date and ID.

    The state is each user's latest 30 transactions and a total count. A late-arriving transaction is retained
    if it ranks among those 30; otherwise it only increments the count.
    """
    users = read_source(transactions.sparkSession, source, "raw_users")
    newest_first = [desc("transaction_date"), desc("transaction_id")]
    key_columns = ["user_id", "transaction_id", "transaction_date"]
    velocity_inputs = annotate_transactions(transactions.filter(IS_DATED)).select(
        *key_columns, *named(**VELOCITY_TERMS)
    )

    def get_latest_per_user(df: DataFrame, limit: int) -> DataFrame:
        return get_top_rows_per_group(
            df, ["user_id"], newest_first, limit, "place"
        ).drop("place")

    def write_batch(
        warehouse: Warehouse, batch: DataFrame, scratch: ScratchSpace
    ) -> None:
        counts = scratch.keep(
            join_users(
                batch.groupBy("user_id").agg(*named(txn_count="count(*)")), users
            )
        )
        affected_users = counts.select("user_id")
        incoming = get_latest_per_user(batch, LONG_WINDOW_SIZE).join(
            affected_users, "user_id"
        )
        if VELOCITY in warehouse.tables:
            previous_counts = warehouse.table(VELOCITY, only=affected_users).select(
                *counts.columns
            )
            counts = (
                counts.union(previous_counts)
                .groupBy("user_id")
                .agg(*named(txn_count="sum(txn_count)"))
            )
            candidates = warehouse.table(_RECENT, only=affected_users).unionByName(
                warehouse.alongside(_RECENT, incoming)
            )
            warehouse.update(
                _RECENT,
                ["user_id"],
                get_latest_per_user(candidates, LONG_WINDOW_SIZE),
                affected_users,
            )
        else:
            warehouse.replace_by_key(
                _RECENT, incoming, "user_id", LONG_WINDOW_SIZE * affected_users.count()
            )

        window_spec = "PARTITION BY user_id ORDER BY transaction_date, transaction_id"
        latest = get_latest_per_user(
            add_rolling_measures(
                warehouse.table(_RECENT, only=affected_users), window_spec
            ),
            1,
        )
        updates = latest.join(warehouse.alongside(_RECENT, counts), "user_id")
        updates = scratch.keep(
            updates.select(*key_columns, "txn_count", *VELOCITY_MEASURES)
        )
        warehouse.update(VELOCITY, ["user_id"], updates)

    return sink.start(velocity_inputs, write_batch)
