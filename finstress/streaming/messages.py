"""Streaming jobs over change feeds containing duplicate, out-of-order and correction messages.

Duplicates can arrive arbitrarily late, so all seen message IDs are persisted in a warehouse table.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from finstress import rules
from finstress.cluster.scratch import ScratchSpace
from finstress.cluster.skew import join_lookup
from finstress.functions.formulas import with_columns, named, is_in
from finstress.operators.staging import stage_transactions
from finstress.plans import incremental
from finstress.plans.upserts import TRANSACTIONS
from finstress.sources.tables import read_source
from finstress.sources.warehouse import Warehouse
from finstress.streaming.sink import WarehouseSink

STAGED = "staged_messages"
QUARANTINED = "quarantined_messages"
FEED_QUALITY = "feed_quality"
_SEEN = "seen_messages"

# Message IDs follow arrival order. Grouping consecutive IDs into pages limits the partitions a batch touches.
_PAGE_BITS = 16

# Data quality checks counted per distinct message; one message can fail several checks.
_QUARANTINE_RULES = {
    "missing_key": "transaction_id IS NULL",
    "unknown_type": f"NOT {is_in('transaction_type', rules.TRANSACTION_TYPES)}",
    "undated": "transaction_date IS NULL",
    "past_month": "transaction_date < trunc(posted_date, 'month')",
}
_REPORT_COUNTS = (
    "deliveries",
    "messages",
    "missing_key",
    "unknown_user",
    "unknown_type",
    "undated",
    "past_month",
)


def start_staging(feed: DataFrame, source: str, sink: WarehouseSink) -> StreamingQuery:
    """Append each message once to ``STAGED``, or to ``QUARANTINED`` if it lacks a key or a known user."""
    users = read_source(feed.sparkSession, source, "raw_users")
    reason_expr = "CASE WHEN transaction_id IS NULL THEN 'missing_key' WHEN is_known IS NULL THEN 'unknown_user' END"

    def write_batch(
        warehouse: Warehouse, batch: DataFrame, scratch: ScratchSpace
    ) -> None:
        messages = _deduplicate_messages(warehouse, batch, scratch)
        warehouse.append(
            STAGED,
            stage_transactions(messages, users, "message_id").filter(
                "transaction_id IS NOT NULL"
            ),
        )
        flagged = join_lookup(
            messages, _known_users(users), ["user_id"], "left", "message_id"
        )
        warehouse.append(
            QUARANTINED,
            flagged.select(*messages.columns, *named(reason=reason_expr)).filter(
                "reason IS NOT NULL"
            ),
        )

    return sink.start(feed, write_batch)


def start_feed_quality(
    feed: DataFrame, source: str, sink: WarehouseSink
) -> StreamingQuery:
    """Maintain ``FEED_QUALITY``: counts of deliveries, distinct messages and failed checks per posting date.

    Each batch is pre-aggregated by user and date before joining the user table, then merged into the stored report.
    """
    users = _known_users(read_source(feed.sparkSession, source, "raw_users"))
    group_keys = ["user_id", "posted_date"]
    flagged = with_columns(feed, posted_date="date(posted_at)").select(
        "message_id", *group_keys, *named(**_QUARANTINE_RULES)
    )
    count_exprs = {
        name: f"count_if({name})"
        for name in ("deliveries", "messages", *_QUARANTINE_RULES)
    }

    def write_batch(
        warehouse: Warehouse, batch: DataFrame, scratch: ScratchSpace
    ) -> None:
        messages = with_columns(
            _deduplicate_messages(warehouse, batch, scratch), messages="true"
        )
        events = batch.select(*group_keys, *named(deliveries="true")).unionByName(
            messages, allowMissingColumns=True
        )
        counts = (
            events.groupBy(*group_keys)
            .agg(*named(**count_exprs))
            .join(users, "user_id", "left")
        )
        counts = with_columns(counts, unknown_user="if(is_known, 0, messages)")
        if FEED_QUALITY in warehouse.tables:
            counts = counts.unionByName(
                warehouse.table(FEED_QUALITY), allowMissingColumns=True
            )
        sum_exprs = {name: f"sum({name})" for name in _REPORT_COUNTS}
        warehouse.replace(
            FEED_QUALITY, counts.groupBy("posted_date").agg(*named(**sum_exprs))
        )

    return sink.start(flagged, write_batch)


def start_upserts(feed: DataFrame, source: str, sink: WarehouseSink) -> StreamingQuery:
    """Upsert the change feed into a stored copy of the source folder's transactions."""
    warehouse = Warehouse(feed.sparkSession, sink.folder)
    if TRANSACTIONS.name not in warehouse.tables:
        TRANSACTIONS.store_copy(warehouse, source)
        warehouse.publish()
    return sink.start(feed, TRANSACTIONS.merge)


def start_risk_profiles(
    transaction_feed: DataFrame,
    user_feed: DataFrame,
    source: str,
    sink: WarehouseSink,
    keep: Collection[str] = incremental.KEEP_PROFILES,
) -> StreamingQuery:
    """Update the risk profiles from both feeds, rescoring only the users affected by each batch.

    The feeds are unioned into one stream so that they share a checkpoint and every batch is applied atomically.
    """
    incremental.initialize_incremental_state(
        Warehouse(transaction_feed.sparkSession, sink.folder), source, keep
    )
    combined_feed = transaction_feed.select(
        struct("*").alias("transaction")
    ).unionByName(
        user_feed.select(struct("*").alias("account")), allowMissingColumns=True
    )

    def write_batch(
        warehouse: Warehouse, batch: DataFrame, scratch: ScratchSpace
    ) -> None:
        transactions, accounts = (
            batch.filter(f"{column} IS NOT NULL").select(f"{column}.*")
            for column in combined_feed.columns
        )
        # Every action on a batch rescans the files of both feeds, so materialize the smaller feed once.
        incremental.apply_messages(
            warehouse, scratch, transactions, scratch.keep(accounts)
        )

    return sink.start(combined_feed, write_batch)


def start_band_alerts(
    feed: DataFrame, source: str, sink: WarehouseSink
) -> StreamingQuery:
    """Log an alert in the batch where a user's month-to-date score rises to HIGH or CRITICAL, or drops back.

    ``incremental.MONTH_ALERTS`` logs alerts by user and month, and only for threshold crossings caused by messages.
    Stored history and inactive users trigger no alerts, but a late-arriving row can trigger one for its own month.
    An ``entered`` or ``escalated`` alert stays open until the month is ``cleared``.
    """
    incremental.initialize_incremental_state(
        Warehouse(feed.sparkSession, sink.folder), source, incremental.KEEP_MONTH_ALERTS
    )
    return sink.start(
        feed,
        lambda warehouse, batch, scratch: incremental.apply_messages(
            warehouse, scratch, batch
        ),
    )


def _deduplicate_messages(
    warehouse: Warehouse, batch: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return distinct unseen messages and mark them as seen. Each task deduplicates locally before the shuffle."""
    key_columns = ["page", "message_id"]
    paged = with_columns(batch, page=f"shiftright(message_id, {_PAGE_BITS})")
    new_messages = paged.distinct()
    if _SEEN in warehouse.tables:
        new_messages = new_messages.join(
            warehouse.table(_SEEN, only=paged.select("page").distinct()),
            key_columns,
            "left_anti",
        )
    new_messages = scratch.keep(new_messages)
    warehouse.update(_SEEN, key_columns, new_messages.select(*key_columns))
    return new_messages.select(*batch.columns)


def _known_users(users: DataFrame) -> DataFrame:
    return users.select("user_id", *named(is_known="true"))
