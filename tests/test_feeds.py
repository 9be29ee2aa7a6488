"""Tests for batch processing of change feeds: upserts, incremental models and backfills."""

from datetime import date

import pytest
from pyspark.sql import DataFrameReader

from finstress.cluster.scratch import ScratchSpace
from finstress.operators.quality import Minimums
from finstress.plans import incremental
from finstress.plans.backfill import backfill_months
from finstress.plans.refresh import daily_refresh, refresh_marts
from finstress.plans.upserts import (
    TRANSACTIONS,
    USERS,
    merge_feeds,
    record_user_history,
    upsert,
)
from finstress.sources.tables import read_source
from finstress.sources.warehouse import Warehouse
from tests.odd_book import generate_edge_case_tables
from tests.odd_book import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    make_message,
    run_duckdb_query,
    table_rows,
    make_transaction,
    user,
    write_tables,
)


def test_upsert_handles_overlapping_out_of_order_batches(
    spark, odd_book, tmp_path, output
):
    tables = generate_edge_case_tables()
    newest_first = sorted(
        tables["transaction_feed"], key=lambda row: row["posted_at"], reverse=True
    )
    for batch in (newest_first[:250], newest_first[150:]):
        source = write_tables(
            tmp_path / "source",
            raw_transactions=tables["raw_transactions"],
            transaction_feed=batch,
        )
        upsert(spark, source, output, TRANSACTIONS)
    warehouse = Warehouse(spark, output)
    assert_same_rows(
        TRANSACTIONS.read(warehouse), run_duckdb_query(odd_book, "merged_transactions")
    )
    null_key_message_ids = sorted(
        {row["message_id"] for row in newest_first if row["transaction_id"] is None}
    )
    quarantined_rows = warehouse.table(TRANSACTIONS.quarantine).collect()
    assert sorted(row.message_id for row in quarantined_rows) == null_key_message_ids


def test_only_affected_users_are_rescored(spark, tmp_path, output, monkeypatch):
    rescored_user_ids = set()
    original_update = Warehouse.update

    def spy_on_update(warehouse, name, key, rows, scope=None):
        if name == incremental.PROFILES:
            rescored_user_ids.update(
                row.user_id for row in scope.collect() + rows.collect()
            )
        original_update(warehouse, name, key, rows, scope)

    monkeypatch.setattr(Warehouse, "update", spy_on_update)
    source = write_tables(
        tmp_path / "source",
        raw_users=[
            user(user_id) for user_id in ("former owner", "new owner", "bystander")
        ],
        raw_transactions=[
            make_transaction(user_id, user_id, "2024-01-05")
            for user_id in ("former owner", "bystander", "latecomer")
        ],
        transaction_feed=[
            make_message(
                1,
                "2025-01-01",
                make_transaction("former owner", "new owner", "2024-02-05"),
            )
        ],
        user_feed=[make_message(1, "2025-01-01", user("latecomer"))],
    )
    warehouse = incremental.apply_feeds(
        spark, source, output, incremental.KEEP_PROFILES
    )

    def collect_user_ids(profiles_df):
        return {row.user_id for row in profiles_df.collect()}

    assert collect_user_ids(warehouse.previous().table(incremental.PROFILES)) == {
        "former owner",
        "bystander",
    }
    assert collect_user_ids(warehouse.table(incremental.PROFILES)) == {
        "new owner",
        "bystander",
        "latecomer",
    }
    assert rescored_user_ids == {"former owner", "new owner", "latecomer"}

    write_tables(tmp_path / "source", raw_transactions=[])
    with pytest.raises(ValueError, match="another history"):
        incremental.apply_feeds(spark, source, output, incremental.KEEP_PROFILES)


def test_small_batch_reads_only_a_subset_of_data_files(
    spark, medium_book, tmp_path, output, monkeypatch
):
    warehouse = Warehouse(spark, output)
    incremental.initialize_incremental_state(
        warehouse, medium_book, incremental.KEEP_SCORES
    )
    stored_files = get_data_file_mtimes(output)
    read_paths = set()
    original_read = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: read_paths.update(paths)
        or original_read(reader, *paths),
    )

    correction = {**table_rows(medium_book, "raw_transactions")[0], "amount": 1.0}
    feed_dir = write_tables(
        tmp_path / "feed", transaction_feed=[make_message(1, "2025-01-01", correction)]
    )
    with ScratchSpace(spark, "test") as scratch:
        incremental.apply_messages(
            warehouse, scratch, read_source(spark, feed_dir, "transaction_feed")
        )
    assert (
        len(stored_files) > 30
        and sum(path.rpartition("/")[0] in read_paths for path in stored_files) == 4
    )
    assert not any(path.startswith(medium_book) for path in read_paths)


def test_correcting_extreme_amounts_does_not_lose_precision(spark, tmp_path, output):
    history = [
        make_transaction(str(amount), "u", "2024-01-05", amount=amount)
        for amount in (1e300, 1e200, 5e7)
    ]
    feed = [
        make_message(message_id, "2025-01-01", {**row, "amount": 1.0})
        for message_id, row in enumerate(history[:2])
    ]
    history.append(
        make_transaction("pay", "u", "2024-01-01", amount=1.0, kind="credit")
    )
    source = write_tables(
        tmp_path / "source",
        raw_transactions=history,
        raw_users=[user("u")],
        transaction_feed=feed,
    )
    kpis_df = incremental.apply_feeds(spark, source, output).table("kpi_summary")
    assert kpis_df.first().avg_spend_to_income == 50_000_002


def test_user_history_handles_overlapping_out_of_order_batches(spark, tmp_path, output):
    updates = [
        ("09:00", "TX"),
        ("09:10", "CA"),
        ("09:20", "CA"),
        ("09:30", "TX"),
        ("12:00", "TX"),
        ("15:00", "WA"),
    ]
    feed = [
        make_message(n, f"2025-01-01T{time}", user("u", state=state))
        for n, (time, state) in enumerate(updates)
    ]
    feed += [
        make_message(9, "2025-01-01T15:00", user("u", state=None)),
        make_message(10, "2025-01-02", user(None)),
    ]
    for batch in (feed[3:], feed[:4]):
        source = write_tables(
            tmp_path / "source", raw_users=[user("u"), user("other")], user_feed=batch
        )
        history_df = record_user_history(spark, source, output)
    validity_exprs = (
        "date_format(valid_from, 'HH:mm')",
        "date_format(valid_to, 'HH:mm')",
    )
    assert sorted(
        map(
            tuple,
            history_df.selectExpr(
                "user_id", "version_number", "state", *validity_exprs
            ).collect(),
        )
    ) == [
        ("other", 1, "TX", None, None),
        ("u", 1, "TX", None, "09:10"),
        ("u", 2, "CA", "09:10", "09:30"),
        ("u", 3, "TX", "09:30", "15:00"),
        ("u", 4, None, "15:00", None),
    ]


def test_backfill_overwrites_only_requested_months(spark, tmp_path, output):
    dates = {
        "jan": "2024-01-05",
        "feb": "2024-02-05",
        "mar": "2024-03-05",
        "apr": "2024-04-05",
        "undated": None,
    }
    history = [
        make_transaction(txn_id, "u", iso_date, amount=1000, kind="credit")
        for txn_id, iso_date in dates.items()
    ]
    source = write_tables(
        tmp_path / "source", raw_transactions=history, raw_users=[user("u")]
    )
    backfill_months(spark, source, output, date(2030, 1, 1), date(2030, 1, 1))
    out_of_range_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(output).items()
        if "2024-02" not in path and "2024-03" not in path
    }

    corrections = [
        make_transaction("jan", "u", dates["jan"], amount=9000, kind="credit"),
        make_transaction("feb", "u", "2024-06-05"),
    ]
    feed = [
        make_message(message_id, "2025-01-01", row)
        for message_id, row in enumerate(corrections)
    ]
    write_tables(tmp_path / "source", transaction_feed=feed)
    for _ in range(2):
        archive_df = backfill_months(
            spark, source, output, date(2024, 2, 1), date(2024, 3, 1)
        )
        months_df = archive_df.select(
            "txn_month", "monthly_income", "behavioral_stress_score"
        ).orderBy("txn_month")
        assert [tuple(row) for row in months_df.collect()] == [
            (None, 1000, 0),
            (date(2024, 1, 1), 1000, 0),
            (date(2024, 3, 1), 1000, 0.36),
            (date(2024, 4, 1), 1000, 0),
        ]
    assert (
        len(out_of_range_mtimes) == 3
        and out_of_range_mtimes.items() <= get_data_file_mtimes(output).items()
    )


def test_backfill_rejects_reversed_date_range(spark, worked_book, output):
    with pytest.raises(ValueError, match="after the last"):
        backfill_months(spark, worked_book, output, date(2024, 3, 1), date(2024, 2, 1))
