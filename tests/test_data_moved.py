"""Tests for job I/O, shuffle volume and memory usage, using task metrics from Spark's event log."""

import json
from contextlib import contextmanager
from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from finstress.cluster.scratch import ScratchSpace
from finstress.cluster.skew import join_lookup
from finstress.operators.marts import adjust_histogram, build_score_histogram
from finstress.plans.upserts import TRANSACTIONS, UpsertTable
from finstress.queries import jobs, models, streams, studies
from finstress.sources.tables import read_history
from finstress.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_message,
    collect_rows,
    run_duckdb_query,
    make_transaction,
    user,
    write_tables,
)

LEDGER_ROWS, OWNERS = 60_000, 1_100


@dataclass(frozen=True)
class Task:
    shuffled: int
    written: int
    memory: int
    read: int
    fetched: int


@pytest.fixture(scope="module")
def ledger(tmp_path_factory) -> str:
    """Create a synthetic dataset with many transactions per user and a small feed that touches every bucket."""

    def make_record(index, user_index, scale=1):
        category, transaction_type = [
            ("transfer_in", "credit"),
            ("rent", "debit"),
            ("payday_loan", "debit"),
        ][index % 3]
        iso_date = f"2024-{1 + index * 2 // LEDGER_ROWS:02}-{1 + index % 28:02}"
        return make_transaction(
            f"t{index:06}",
            f"u{user_index % OWNERS}",
            iso_date,
            category,
            scale * (1.0 + index % 97),
            transaction_type,
        )

    feed_indices = range(0, LEDGER_ROWS + 6_000, 61)
    return write_tables(
        tmp_path_factory.mktemp("ledger"),
        raw_transactions=[make_record(index, index) for index in range(LEDGER_ROWS)],
        raw_users=[user(f"u{index}") for index in range(OWNERS)],
        transaction_feed=[
            make_message(index, "2025-01-01", make_record(index, index + 1, 50))
            for index in feed_indices
        ],
        user_feed=[
            make_message(index, "2025-01-01", user(f"u{index}", "high_earner"))
            for index in range(30)
        ],
    )


@pytest.fixture
def recorded(spark, tmp_path, settings):
    """Disable auto-broadcast joins and return a context manager whose list is filled with task metrics on exit."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm

    @contextmanager
    def record_task_metrics():
        log_conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(tmp_path.as_uri()),
            log_conf,
        )
        tasks = []
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield tasks
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        with (tmp_path / "events").open() as event_log:
            for metrics in (
                json.loads(line)["Task Metrics"]
                for line in event_log
                if '"Task Metrics"' in line
            ):
                shuffled = metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
                written = metrics["Output Metrics"]["Records Written"]
                read = metrics["Input Metrics"]["Records Read"]
                fetched = metrics["Shuffle Read Metrics"]["Total Records Read"]
                tasks.append(
                    Task(
                        shuffled,
                        written,
                        metrics["Peak Execution Memory"],
                        read,
                        fetched,
                    )
                )

    return record_task_metrics


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_cohort_spend_7d,
        streams.stream_payday_alerts,
        streams.stream_monthly_cashflow,
    ],
)
def test_stream_input_is_written_without_buffering_rows(spark, ledger, recorded, query):
    with recorded() as tasks:
        query(spark, ledger)
    write_tasks = [task for task in tasks if task.written > LEDGER_ROWS / 4]
    assert sum(task.written for task in write_tasks) == LEDGER_ROWS and not any(
        task.memory for task in write_tasks
    )


def test_streaming_velocity_does_not_reshuffle_stored_transactions(
    spark, ledger, recorded
):
    with recorded() as tasks:
        rows = collect_rows(streams.stream_spend_velocity(spark, ledger))
    assert sum(task.shuffled for task in tasks) < 3 * LEDGER_ROWS
    assert_same_rows(rows, run_duckdb_query(ledger, "current_velocity"))


def test_velocity_partition_count_scales_with_input_size(spark, ledger, monkeypatch):
    monkeypatch.setattr("finstress.cluster.skew.TASK_ROWS", 3_000)
    partition_sizes = (
        models.spend_velocity(spark, ledger)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_sizes) == LEDGER_ROWS
        and max(row["count"] for row in partition_sizes) < 6_000
    )


def test_onset_profile_joins_months_without_broadcast(spark, small_book):
    plan = (
        studies.stress_onset_profile(spark, small_book)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    joins = [
        line for line in plan.splitlines() if "Join" in line and "txn_month" in line
    ]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]


def test_staging_shuffles_each_transaction_once(spark, ledger, recorded):
    with recorded() as tasks:
        models.stage_transactions(spark, ledger).write.save(
            format="noop", mode="append"
        )
    assert LEDGER_ROWS <= sum(task.shuffled for task in tasks) < 1.1 * LEDGER_ROWS


def test_co_bucketed_updates_are_merged_without_shuffle(spark, output, recorded):
    warehouse = Warehouse(spark, output)
    warehouse.replace_by_key(
        "t", spark.range(20_000).selectExpr("id", "'old' AS value"), "id", 20_000
    )
    with ScratchSpace(spark, "test") as scratch:
        updates_df = spark.range(15_000, 25_000).selectExpr("id", "'new' AS value")
        updates_df = scratch.keep_bucketed(
            updates_df, warehouse.tables["t"]["buckets"], "id"
        )
        with recorded() as tasks:
            warehouse.update("t", ["id"], updates_df)
    assert sum(task.shuffled for task in tasks) < 100
    assert dict(warehouse.table("t").groupBy("value").count().collect()) == {
        "old": 15_000,
        "new": 10_000,
    }


@pytest.mark.parametrize(("keys", "most"), [(30_000, 91_000), (1, 100)])
def test_merge_shuffles_messages_once_and_deduplicates_hot_keys_first(
    spark, output, recorded, keys, most
):
    warehouse = Warehouse(spark, output)
    table = UpsertTable("t", "feed", "key")
    messages_df = spark.range(0, 30_000, 1, 4).selectExpr(
        f"id % {keys} AS key", "id AS posted_at", "id AS message_id"
    )
    warehouse.replace_by_key(
        "t",
        spark.sql("SELECT 0L AS key, -1L AS posted_at, -1L AS message_id"),
        "key",
        1,
    )
    with ScratchSpace(spark, "test") as scratch, recorded() as tasks:
        table.merge(warehouse, messages_df, scratch)
    # Each key is also shuffled once for the count and once for the lookup.
    assert sum(task.shuffled for task in tasks) < most
    assert warehouse.table("t").selectExpr("count(*)", "max(message_id)").first() == (
        keys,
        29_999,
    )


def test_histogram_update_does_not_shuffle_unchanged_scores(spark, recorded):
    def make_scores(first_user_cohort):
        return spark.range(2000).selectExpr(
            "string(id) AS user_id",
            f"if(id = 0, '{first_user_cohort}', 'other') AS cohort",
            "date'2024-01-01' AS txn_month",
            "id / 10000 AS behavioral_stress_score",
            "'LOW' AS stress_band",
            "0.5D AS spend_to_income_ratio",
            "double(NULL) AS income_cv",
            "id % 2 AS payday_loan_count",
        )

    with ScratchSpace(spark, "test") as scratch:
        old_df, new_df = (
            scratch.keep_bucketed(make_scores(cohort), 8, "user_id")
            for cohort in ("old", "new")
        )
        histogram_df = scratch.keep(build_score_histogram(old_df))
        with recorded() as tasks:
            adjusted_df = scratch.keep(adjust_histogram(histogram_df, new_df, old_df))
        assert sum(task.shuffled for task in tasks) < 2010
        assert_same_rows(
            adjusted_df.orderBy("points"),
            build_score_histogram(new_df).orderBy("points"),
            ordered=True,
        )


def test_on_demand_lookup_avoids_shuffle_when_lookup_columns_are_unused(
    spark, recorded
):
    fact_df = spark.range(0, 40_000, 1, 2).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id % 101, 0)) AS key"
    )
    # The lookup table has a null key, a duplicate key (1) and a missing key (100).
    lookup_df = spark.range(101).selectExpr(
        "if(id = 100, 1, nullif(id, 0)) AS key", "id AS value"
    )
    joined_df = join_lookup(
        fact_df, lookup_df, ["key"], row_id="id", block_rows=5000, on_demand=True
    )
    expected_df = fact_df.join(lookup_df, "key")
    with recorded() as tasks:
        total = joined_df.agg(F.sum("id")).first()
    assert (
        total == expected_df.agg(F.sum("id")).first()
        and sum(task.shuffled for task in tasks) < 4000
    )
    assert_same_rows(joined_df, expected_df)


def test_on_demand_lookup_skips_sampling_when_lookup_columns_are_unused(
    spark, ledger, recorded
):
    transactions_df, users_df = read_history(spark, ledger)
    users_df = users_df.filter("user_id <> 'u7'")
    with recorded() as tasks:
        count = join_lookup(
            transactions_df, users_df, ["user_id"], on_demand=True
        ).count()
    assert count == transactions_df.join(users_df, "user_id").count()
    assert sum(task.read for task in tasks) < 3.1 * LEDGER_ROWS


@pytest.mark.parametrize("partners", [0, 1, 2])
def test_on_demand_lookup_splits_skewed_key_across_tasks(
    spark, recorded, settings, partners
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    fact_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id", "if(id % 4 = 0, id % 100, -1) AS key"
    )
    lookup_df = spark.range(-partners, 100).selectExpr(
        "greatest(id, -1) AS key", "id AS value"
    )
    with recorded() as tasks:
        joined_rows = collect_rows(
            join_lookup(
                fact_df,
                lookup_df,
                ["key"],
                row_id="id",
                block_rows=1000,
                on_demand=True,
            )
        )
    assert max(task.fetched for task in tasks) < 15_000
    assert_same_rows(joined_rows, fact_df.join(lookup_df, "key"))


@pytest.mark.parametrize(("row_count", "table_rows"), [(60, 6), (60, 0), (0, 6)])
def test_on_demand_lookup_matches_inner_join_on_edge_cases(
    spark, settings, row_count, table_rows
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Row IDs and the join keys on both sides include duplicates and nulls.
    fact_df = spark.range(row_count).selectExpr(
        "nullif(id % 4, 0) AS id", "nullif(id % 5, 0) AS key"
    )
    lookup_df = spark.range(table_rows).selectExpr(
        "nullif(id % 4, 0) AS key", "id AS value"
    )
    assert_same_rows(
        join_lookup(
            fact_df, lookup_df, ["key"], row_id="id", block_rows=5, on_demand=True
        ),
        fact_df.join(lookup_df, "key"),
    )


def test_merge_on_read_does_not_shuffle_keys_outside_base(spark, output, recorded):
    warehouse = Warehouse(spark, output)
    warehouse.replace_as_base(
        "t", spark.range(2000).selectExpr("id", "'old' AS value"), "id"
    )
    warehouse.update(
        "t", ["id"], spark.range(1990, 5000).selectExpr("id", "'new' AS value")
    )
    with recorded() as tasks:
        counts = dict(warehouse.table("t").groupBy("value").count().collect())
    assert (
        counts == {"old": 1990, "new": 3010}
        and sum(task.shuffled for task in tasks) < 100
    )


def test_base_key_ranges_are_balanced_and_computed_in_one_pass(
    spark, ledger, output, recorded
):
    warehouse = Warehouse(spark, output)
    with recorded() as tasks:
        TRANSACTIONS.store_copy(warehouse, ledger)
    assert sum(task.read for task in tasks) == 2 * LEDGER_ROWS
    rows_per_file = (
        warehouse.table(TRANSACTIONS.name).groupBy(input_file_name()).count().collect()
    )
    assert (
        len(rows_per_file) == 16
        and max(row["count"] for row in rows_per_file) < 1.2 * LEDGER_ROWS / 16
    )


def test_merge_scans_messages_once_each_for_keys_updates_and_quarantine(
    spark, output, recorded
):
    warehouse = Warehouse(spark, output)
    table = UpsertTable("t", "feed", "key")
    messages_df = spark.range(30_000).selectExpr(
        "nullif(id % 100, 0) AS key", "id AS posted_at", "id AS message_id"
    )
    warehouse.replace_by_key("t", messages_df.filter("false"), "key", 1)
    with ScratchSpace(spark, "test") as scratch, recorded() as tasks:
        table.merge(warehouse, messages_df, scratch)
    assert sum(task.read for task in tasks) < 3.1 * 30_000
    assert (
        warehouse.table("t").count() == 99
        and warehouse.table(table.quarantine).count() == 300
    )


def test_revising_all_buckets_scans_stored_rows_once_without_shuffle(
    spark, output, recorded
):
    warehouse = Warehouse(spark, output)
    keys_df = spark.range(19_900, 20_100)
    warehouse.replace_by_key(
        "t", spark.range(20_000).selectExpr("id", "1L AS total"), "id", 20_000
    )
    increments_df = warehouse.alongside("t", keys_df.selectExpr("id", "10L AS total"))
    with recorded() as tasks:
        warehouse.revise(
            "t",
            keys_df,
            lambda df: df.union(increments_df)
            .groupBy("id")
            .agg(F.sum("total").alias("total")),
        )
    # Counting stored rows from the Parquet footers also adds to the records-read metric.
    assert (
        sum(task.read for task in tasks) < 2.1 * 20_000
        and sum(task.shuffled for task in tasks) < 1000
    )
    assert dict(warehouse.table("t").groupBy("total").count().collect()) == {
        1: 19_900,
        11: 100,
        10: 100,
    }


def test_streaming_profiles_scan_transactions_three_times_at_startup_and_at_most_once_per_batch(
    spark, ledger, recorded
):
    with recorded() as tasks:
        streams.stream_risk_profiles(spark, ledger)
    assert sum(task.read for task in tasks) < (3 + 3) * LEDGER_ROWS


def test_streaming_cashflow_does_not_reshuffle_stored_months(spark, ledger, recorded):
    with recorded() as tasks:
        rows = collect_rows(streams.stream_monthly_cashflow(spark, ledger))
    # Each of the three batches shuffles a user-month twice (state store, then bucket) and each user once.
    assert sum(task.shuffled for task in tasks) < 1.1 * 3 * (2 * len(rows) + OWNERS)
    assert_same_rows(rows, run_duckdb_query(ledger, "monthly_cashflow"))
