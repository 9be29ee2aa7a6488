"""Upsert change feeds into the stored source tables by primary key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from finstress.cluster.concurrency import run_concurrently
from finstress.cluster.scratch import ScratchSpace
from finstress.cluster.skew import BLOCK_ROWS
from finstress.operators import feeds
from finstress.plans.runs import exclusive
from finstress.session import create_isolated_session
from finstress.sources.schemas import SOURCE_SCHEMAS
from finstress.sources.tables import read_source, source_path
from finstress.sources.warehouse import BASE_RANGES, CODEC, Warehouse

USER_HISTORY = "user_attribute_history"
_USER_VERSIONS = "user_versions"
_TRACKED_COLUMNS = ("cohort", "state", "avg_monthly_income")


@dataclass(frozen=True)
class UpsertTable:
    """A source table and its change feed. Each merged row records the message it came from.

    A ledger is far larger than its change set, so it is stored as a base that merges never rewrite.
    """

    name: str
    feed: str
    key: str
    is_ledger: bool = False

    @property
    def quarantine(self) -> str:
        """Name of the warehouse table that holds messages with a null key."""
        return f"quarantined_{self.feed}"

    def history(self, spark: SparkSession, source: str) -> DataFrame:
        """Read the source table with the feed's schema. Its rows are unversioned, so any message supersedes them."""
        return spark.read.schema(SOURCE_SCHEMAS[self.feed]).parquet(
            source_path(source, self.name)
        )

    def store_copy(self, warehouse: Warehouse, source: str) -> None:
        """Copy the source table into the warehouse if it is missing, partitioned by key. The caller must publish."""
        if self.name in warehouse.tables:
            return
        if self.is_ledger:
            # Allow one concurrent writer per key range so that tasks can skip the sort before writing.
            session = create_isolated_session(warehouse.spark)
            session.conf.set(
                "spark.sql.maxConcurrentOutputFileWriters", BASE_RANGES + 1
            )
            warehouse.replace_as_base(
                self.name, self.history(session, source), self.key
            )
        else:
            source_df = self.history(warehouse.spark, source)
            warehouse.replace_by_key(self.name, source_df, self.key, source_df.count())

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the merged table with its nine source columns, dropping the version columns."""
        return warehouse.table(self.name).drop(*feeds.VERSION_COLUMNS)

    def merge(
        self,
        warehouse: Warehouse,
        messages: DataFrame,
        scratch: ScratchSpace,
        old_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert messages, quarantine those with a null key, and return the changes from ``feeds.compute_revisions``.

        Replaced rows are returned with ``old_columns``. If none are requested, only rows written by earlier messages
        are looked up, since no other row can be newer than an incoming message.
        """
        stored = warehouse.table if old_columns else warehouse.beyond_base
        key_counts_df = scratch.keep(feeds.count_messages_per_key(messages, self.key))
        existing_df = stored(self.name, only=key_counts_df.select(self.key))
        existing_df = existing_df.select(
            *dict.fromkeys([self.key, *feeds.VERSION_COLUMNS, *old_columns])
        )
        if not old_columns:
            existing_df = existing_df.filter("message_id IS NOT NULL")

        def upsert_messages() -> DataFrame:
            num_keys, num_hot_keys = key_counts_df.selectExpr(
                "count(*)", f"count_if(count > {BLOCK_ROWS})"
            ).first()
            num_buckets = warehouse.buckets_after(self.name, self.key, num_keys)
            revisions_df = feeds.compute_revisions(
                existing_df,
                messages,
                self.key,
                num_buckets,
                may_be_flooded=num_hot_keys > 0,
            )
            revisions_df = scratch.keep_bucketed(revisions_df, num_buckets, self.key)
            warehouse.update(self.name, [self.key], feeds.get_added_rows(revisions_df))
            return revisions_df

        def quarantine_null_keys() -> None:
            null_key_df = scratch.keep(
                messages.filter(f"{self.key} IS NULL").distinct()
            )
            warehouse.update(self.quarantine, ["message_id"], null_key_df)

        return run_concurrently(warehouse.spark, upsert_messages, quarantine_null_keys)[
            0
        ]


TRANSACTIONS = UpsertTable(
    "raw_transactions", "transaction_feed", "transaction_id", is_ledger=True
)
USERS = UpsertTable("raw_users", "user_feed", "user_id")


def store_sources(spark: SparkSession, source: str, output: str) -> Warehouse:
    """Copy the transactions and users tables into a warehouse so that jobs can use it as their source."""
    with exclusive(spark, output):
        warehouse = Warehouse(spark, output)
        run_concurrently(
            spark,
            *(
                partial(table.store_copy, warehouse, source)
                for table in (TRANSACTIONS, USERS)
            ),
        )
        warehouse.publish()
    return warehouse


def merge_feeds(
    spark: SparkSession,
    source: str,
    output: str,
    tables: Sequence[UpsertTable] = (TRANSACTIONS, USERS),
) -> Warehouse:
    """Merge the source folder's feeds into stored copies of their tables, and publish them together."""
    with exclusive(spark, output), ScratchSpace(spark, "upsert", CODEC) as scratch:
        warehouse = Warehouse(spark, output)

        def merge_table_feed(table: UpsertTable) -> None:
            table.store_copy(warehouse, source)
            table.merge(warehouse, read_source(spark, source, table.feed), scratch)

        run_concurrently(spark, *(partial(merge_table_feed, table) for table in tables))
        warehouse.publish()
    return warehouse


def upsert(
    spark: SparkSession, source: str, output: str, table: UpsertTable
) -> DataFrame:
    """Merge one feed and return the merged table."""
    return table.read(merge_feeds(spark, source, output, [table]))


def record_user_history(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Apply the user feed to the SCD Type 2 history of cohort, state and declared income, and return the history.

    All versions, including no-op updates, are stored in a separate table because a late-arriving message may
    precede any of them.
    """
    columns = ["user_id", *_TRACKED_COLUMNS, *feeds.VERSION_COLUMNS]
    with exclusive(spark, output), ScratchSpace(spark, "user-history") as scratch:
        warehouse = Warehouse(spark, output)
        messages = read_source(spark, source, USERS.feed).select(*columns)
        if _USER_VERSIONS in warehouse.tables:
            existing_df = warehouse.table(
                _USER_VERSIONS, only=feeds.keys_of(messages, USERS.key)
            )
        else:
            existing_df = USERS.history(spark, source).select(*columns)
        versions_df = scratch.keep(
            feeds.deduplicate_versions(existing_df.unionByName(messages), USERS.key)
        )
        history_df = scratch.keep(
            feeds.build_validity_periods(versions_df, USERS.key, _TRACKED_COLUMNS)
        )
        updates = {_USER_VERSIONS: versions_df, USER_HISTORY: history_df}
        run_concurrently(
            spark,
            *(
                partial(warehouse.update, name, [USERS.key], df)
                for name, df in updates.items()
            ),
        )
        warehouse.publish()
    return warehouse.table(USER_HISTORY)
