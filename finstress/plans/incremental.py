"""Incrementally update stored scores and marts from the change feeds, rescoring only the affected users.

The warehouse stores exact monthly totals per user. A correction subtracts the old version of a transaction and
adds the new one, so even a pooled account that appears in every batch is rescored from one row per month rather
than from its transactions. The cohort and KPI marts are adjusted the same way through the score histogram.
Transactions are partitioned by id and all other tables by user, so a batch reads only the data for its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from finstress.cluster.concurrency import run_concurrently
from finstress.cluster.scratch import ScratchSpace, checkpoint
from finstress.functions.money import is_extreme_amount
from finstress.operators import changes, feeds, marts
from finstress.operators.cashflow import (
    SCORED_COLUMNS,
    USER_MONTH,
    adjust_totals,
    cashflow_from_totals,
    aggregate_monthly_totals,
)
from finstress.operators.scores import score_cashflow
from finstress.operators.staging import join_users
from finstress.plans.runs import open_run
from finstress.plans.upserts import TRANSACTIONS, USERS
from finstress.sources.tables import fingerprint, read_source
from finstress.sources.warehouse import CODEC, Warehouse

TOTALS = "monthly_totals"
SCORES = "stress_scores"
PROFILES = "user_risk_profile"
HISTOGRAM = "score_histogram"
ALERTS = "band_change_alerts"
MONTH_ALERTS = "month_band_alerts"
# The profile snapshot from when alerts were last raised, and the monthly alerts that have not been cleared.
_ALERTED_PROFILES = "alerted_profiles"
_OPEN_ALERTS = "open_month_alerts"

# An estimate used only to size the partitions of tables keyed by user.
MONTHS_PER_USER = 12

# The sets of tables that a warehouse can maintain incrementally.
KEEP_SCORES = (SCORES,)
KEEP_PROFILES = (PROFILES,)
KEEP_ALERTS = (PROFILES, ALERTS)
KEEP_MONTH_ALERTS = (SCORES, MONTH_ALERTS)
KEEP_MARTS = (SCORES, PROFILES, HISTOGRAM)
KEEP_ALL = (*KEEP_MARTS, ALERTS)


def apply_feeds(
    spark: SparkSession,
    source: str,
    output: str,
    requested_tables: Collection[str] = KEEP_MARTS,
) -> Warehouse:
    """Apply the transaction and user feeds to a warehouse, initializing it from the history if needed."""
    with open_run(spark, output, identity=None), ScratchSpace(
        spark, "feeds", CODEC
    ) as scratch:
        warehouse = Warehouse(spark, output)
        initialize_incremental_state(warehouse, source, requested_tables)
        messages = (
            read_source(spark, source, table.feed) for table in (TRANSACTIONS, USERS)
        )
        apply_messages(warehouse, scratch, *messages)
        warehouse.publish()
    return warehouse


def initialize_incremental_state(
    warehouse: Warehouse, source: str, requested_tables: Collection[str]
) -> None:
    """Publish the initial state, unless these tables are already maintained and no other job has modified them.

    After an upsert or a refresh, the maintained tables are rebuilt from the warehouse's own source tables, and
    intervening changes are alerted once. Raises ``ValueError`` if the source history differs from the original.
    """
    spark = warehouse.spark
    history_fingerprint = fingerprint(spark, source, TRANSACTIONS.name, USERS.name)
    if history_fingerprint != warehouse.notes.get("history", history_fingerprint):
        raise ValueError(
            f"{warehouse.folder.path} was built on another history than {source} holds; start a new one"
        )
    maintained_tables = sorted({*warehouse.notes.get("keeps", ()), *requested_tables})
    if (
        maintained_tables == warehouse.notes.get("keeps")
        and _get_table_stamps(warehouse, maintained_tables)
        == warehouse.notes["followed"]
    ):
        return

    run_concurrently(
        spark,
        *(
            partial(table.store_copy, warehouse, source)
            for table in (TRANSACTIONS, USERS)
        ),
    )
    users = USERS.read(warehouse)
    write_by_user = partial(
        warehouse.replace_by_key,
        key="user_id",
        expected_rows=MONTHS_PER_USER * users.count(),
    )
    scores = _score_totals(
        write_by_user(TOTALS, aggregate_monthly_totals(TRANSACTIONS.read(warehouse))),
        users,
    )
    if SCORES in maintained_tables:
        scores = write_by_user(SCORES, scores)
    if PROFILES in maintained_tables:
        write_by_user(PROFILES, marts.user_risk_profile(scores))
    if HISTOGRAM in maintained_tables:
        _store_summaries(warehouse, marts.build_score_histogram(scores))
    if _ALERTED_PROFILES in warehouse.tables:
        _append_alerts(
            warehouse,
            ALERTS,
            changes.band_changes(
                warehouse.table(_ALERTED_PROFILES), warehouse.table(PROFILES)
            ),
        )
    _record_incremental_state(warehouse, maintained_tables)
    warehouse.publish(history=history_fingerprint)


def apply_messages(
    warehouse: Warehouse,
    scratch: ScratchSpace,
    transaction_messages: DataFrame,
    user_messages: DataFrame | None = None,
) -> None:
    """Apply a batch of messages to every maintained table. The caller publishes, so the update is atomic."""
    spark = warehouse.spark
    maintained_tables = warehouse.notes["keeps"]
    merges = [
        partial(
            TRANSACTIONS.merge, warehouse, transaction_messages, scratch, SCORED_COLUMNS
        )
    ]
    if user_messages is not None:
        merges.append(
            partial(USERS.merge, warehouse, user_messages, scratch, ["user_id"])
        )
    revisions = run_concurrently(spark, *merges)
    affected_users = scratch.keep(
        reduce(DataFrame.union, (df.select("user_id") for df in revisions))
        .dropna()
        .distinct()
    )

    needs_snapshot = {
        SCORES: MONTH_ALERTS in maintained_tables or HISTOGRAM in maintained_tables,
        PROFILES: ALERTS in maintained_tables,
    }
    table_names = [
        USERS.name,
        *(name for name, is_needed in needs_snapshot.items() if is_needed),
    ]
    snapshots = dict(
        zip(
            table_names,
            run_concurrently(
                spark,
                *(
                    partial(warehouse.table, name, affected_users)
                    for name in table_names
                ),
            ),
        )
    )

    read_merged_transactions = partial(TRANSACTIONS.read, warehouse)
    copartition = partial(warehouse.alongside, TOTALS)
    totals = warehouse.revise(
        TOTALS,
        affected_users,
        lambda stored: _apply_revisions_to_totals(
            stored, revisions[0], read_merged_transactions, copartition
        ),
    )
    # Joining to the affected users filters out all other users' totals before scoring.
    scores = _score_totals(totals, snapshots[USERS.name])
    if SCORES in maintained_tables:
        # Rows read back from the table are already partitioned by user, so the next step avoids a shuffle.
        warehouse.update(SCORES, ["user_id"], scores, affected_users)
        scores = warehouse.table(SCORES, affected_users)
    if PROFILES in maintained_tables:
        warehouse.update(
            PROFILES, ["user_id"], marts.user_risk_profile(scores), affected_users
        )
    if ALERTS in maintained_tables:
        _append_alerts(
            warehouse,
            ALERTS,
            changes.band_changes(
                snapshots[PROFILES], warehouse.table(PROFILES, affected_users)
            ),
        )
    if MONTH_ALERTS in maintained_tables:
        _append_crossing_alerts(
            warehouse, scratch, changes.band_crossings(snapshots[SCORES], scores)
        )
    if HISTOGRAM in maintained_tables:
        _store_summaries(
            warehouse,
            marts.adjust_histogram(
                warehouse.table(HISTOGRAM), scores, snapshots[SCORES]
            ),
        )
    _record_incremental_state(warehouse, maintained_tables)


def preview_restatements(
    history: DataFrame, users: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the scores that these transaction messages would change, up to the last month in the history."""
    key = TRANSACTIONS.key
    with ScratchSpace(history.sparkSession, "restatements") as scratch:
        matched_history = history.join(feeds.keys_of(messages, key), key, "left_semi")
        revisions, totals = run_concurrently(
            history.sparkSession,
            partial(
                scratch.keep,
                feeds.compute_revisions(matched_history, messages, key).select(
                    "is_new", *SCORED_COLUMNS
                ),
            ),
            partial(scratch.keep, aggregate_monthly_totals(history)),
        )
        old_totals = totals.join(
            feeds.keys_of(revisions, "user_id"), "user_id", "left_semi"
        )
        new_totals = _apply_revisions_to_totals(
            old_totals, revisions, partial(feeds.apply_feed, history, messages, key)
        )
        last_published_month = (
            join_users(totals, users).agg(F.max("txn_month")).scalar()
        )
        restated = changes.restatements(
            _score_totals(old_totals, users), _score_totals(new_totals, users)
        )
        return checkpoint(restated.filter(col("txn_month") <= last_published_month))


def _apply_revisions_to_totals(
    totals: DataFrame,
    revisions: DataFrame,
    read_merged_transactions: Callable[[], DataFrame],
    copartition: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply revisions to the totals. In the rare case that an extreme amount is retracted, recompute that user's totals."""
    adjusted = adjust_totals(
        totals,
        feeds.get_added_rows(revisions),
        feeds.get_replaced_rows(revisions),
        copartition,
    )
    users_to_recompute = feeds.keys_of(
        feeds.get_replaced_rows(revisions).filter(is_extreme_amount("amount")),
        "user_id",
    )
    if users_to_recompute.isEmpty():
        return adjusted
    recomputed = aggregate_monthly_totals(read_merged_transactions()).join(
        users_to_recompute, "user_id", "left_semi"
    )
    return adjusted.join(users_to_recompute, "user_id", "left_anti").unionByName(
        recomputed
    )


def _score_totals(totals: DataFrame, users: DataFrame) -> DataFrame:
    return score_cashflow(cashflow_from_totals(totals, users))


def _get_table_stamps(
    warehouse: Warehouse, maintained_tables: Collection[str]
) -> dict[str, str | None]:
    return {
        name: warehouse.stamp(name)
        for name in (TRANSACTIONS.name, USERS.name, TOTALS, *maintained_tables)
    }


def _record_incremental_state(
    warehouse: Warehouse, maintained_tables: list[str]
) -> None:
    if ALERTS in maintained_tables:
        warehouse.tables[_ALERTED_PROFILES] = warehouse.tables[PROFILES]
    warehouse.notes.update(
        keeps=maintained_tables,
        followed=_get_table_stamps(warehouse, maintained_tables),
    )


def _append_alerts(warehouse: Warehouse, table_name: str, alerts: DataFrame) -> None:
    """Append alerts to a log table, tagged with the warehouse ``version`` that will publish them."""
    warehouse.append(
        table_name,
        alerts.withColumn("version", lit(warehouse.version + 1).cast("bigint")),
    )


def _append_crossing_alerts(
    warehouse: Warehouse, scratch: ScratchSpace, crossings: DataFrame
) -> None:
    """Log every upward band crossing, and downward crossings only when they clear an open alert."""
    crossings = scratch.keep(crossings)
    raised = crossings.filter("alert_type <> 'cleared'")
    cleared = crossings.filter("alert_type = 'cleared'")
    alerts = raised
    if _OPEN_ALERTS in warehouse.tables:
        open_alerts = warehouse.table(_OPEN_ALERTS, only=cleared.select(*USER_MONTH))
        alerts = raised.unionByName(
            cleared.join(open_alerts, list(USER_MONTH), "left_semi")
        )
    _append_alerts(warehouse, MONTH_ALERTS, alerts)
    warehouse.update(
        _OPEN_ALERTS, USER_MONTH, raised.select(*USER_MONTH), scope=crossings
    )


def _store_summaries(warehouse: Warehouse, histogram: DataFrame) -> None:
    histogram = warehouse.replace(HISTOGRAM, histogram)
    profiles = warehouse.table(PROFILES)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            "cohort_health", marts.cohort_health_from_histogram(histogram)
        ),
        lambda: warehouse.replace(
            "kpi_summary", marts.kpi_summary_from_histogram(histogram, profiles)
        ),
    )
