"""Test per-batch streaming output and exactly-once processing across crashes."""

import os
import time
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from finstress import rules
from finstress.operators.cashflow import USER_MONTH
from finstress.queries import streams
from finstress.sources.schemas import SOURCE_SCHEMAS
from finstress.sources.warehouse import Warehouse
from finstress.streaming import messages
from finstress.streaming.catalog import STREAMING_JOBS
from finstress.streaming.sink import WarehouseSink
from tests.by_hand import group_rows
from tests.support import (
    assert_same_rows,
    make_message,
    collect_rows,
    run_duckdb_query,
    table_rows,
    make_transaction,
    write_rows,
)


@pytest.fixture
def deliver(spark, tmp_path, output, settings):
    """Provide a helper that writes rows to a job's input directory, runs the job and returns its result table."""
    settings({"spark.sql.shuffle.partitions": "2"})
    file_ids = count()

    def run_job(job_name, source, rows, days_old=0):
        job = STREAMING_JOBS[job_name]
        input_dir = tmp_path / "inbox" / job.streams[0]
        input_dir.mkdir(parents=True, exist_ok=True)
        file_path = input_dir / f"{next(file_ids)}.parquet"
        write_rows(file_path, SOURCE_SCHEMAS[job.streams[0]], rows)
        os.utime(file_path, (time.time() - days_old * 86_400,) * 2)
        job.start(
            spark, str(input_dir.parent), source, WarehouseSink(output)
        ).awaitTermination()
        return Warehouse(spark, output).table(job.result)

    return run_job


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        ("monthly-cashflow", "monthly_cashflow"),
        ("payday-alerts", "payday_alerts"),
        ("cohort-spend", "cohort_spend_7d"),
        ("spend-velocity", "current_velocity"),
        ("staging", "staged_messages"),
        ("feed-quality", "feed_quality"),
    ],
)
def test_recovers_from_crashes_before_and_after_publish(
    odd_book, deliver, job, definition
):
    rows = table_rows(odd_book, STREAMING_JOBS[job].streams[0])
    original_publish = Warehouse.publish

    def publish_and_crash(warehouse, **metadata):
        original_publish(warehouse, **metadata)
        raise OSError("crash")

    deliver(job, odd_book, rows[0::3])
    with patch.object(
        Warehouse, "publish", side_effect=OSError("crash")
    ), pytest.raises(StreamingQueryException):
        deliver(job, odd_book, rows[1::3])
    with patch.object(Warehouse, "publish", publish_and_crash), pytest.raises(
        StreamingQueryException
    ):
        deliver(job, odd_book, [])
    expected = run_duckdb_query(odd_book, definition)
    assert_same_rows(deliver(job, odd_book, rows[2::3]).select(*expected[0]), expected)


@pytest.mark.parametrize(
    ("job", "column"), [("monthly-cashflow", "monthly_spend"), ("staging", "amount")]
)
def test_processes_late_arriving_files(worked_book, deliver, job, column):
    for i, days_old in enumerate((0, 30, 6), start=1):
        row = make_message(
            i,
            "2025-01-01",
            make_transaction(f"t{i}", "u1", "2025-01-01", amount=10.0**i),
        )
        result_df = deliver(job, worked_book, [row], days_old)
    assert result_df.groupBy().sum(column).first()[0] == 1110


def test_uses_rocksdb_state_store_regardless_of_session_config(
    spark, worked_book, deliver, output
):
    deliver(
        "monthly-cashflow", worked_book, [make_transaction("t", "u1", "2025-01-01")]
    )
    assert "RocksDB" in Path(output, "checkpoint", "offsets", "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_deduplicates_message_ids_across_batches(spark, worked_book, deliver, output):
    for message_ids in ([1, 2, 2], [2, 3, 1]):
        report_df = deliver(
            "feed-quality",
            worked_book,
            [
                make_message(n, "2025-01-01", make_transaction("t", "u1", None))
                for n in message_ids
            ],
        )
    assert (report_df.first().deliveries, report_df.first().messages) == (6, 3)
    assert Warehouse(spark, output).table("seen_messages").count() == 3
    assert not Path(output, "checkpoint", "state").exists()


def test_second_loan_in_month_triggers_payday_alert(worked_book, deliver):
    loan_dates = ["2024-05-30", "2024-06-01", "2024-05-02", "2024-05-03"]
    loans = [
        make_transaction(f"loan{i}", "u1", loan_date, "payday_loan")
        for i, loan_date in enumerate(loan_dates)
    ]
    batches = (loans[:2], loans[2:3], loans[3:])
    assert [
        deliver("payday-alerts", worked_book, batch).count() for batch in batches
    ] == [0, 1, 1]


def test_staging_quarantines_each_invalid_message_once(
    spark, worked_book, deliver, output
):
    records = [
        make_transaction("t", "u1", None),
        make_transaction(None, "u1", None),
        make_transaction("t", "nobody", None),
        make_transaction("t", None, None),
    ]
    staged_df = deliver(
        "staging",
        worked_book,
        [make_message(n, "2025-01-01", record) for n, record in enumerate(records)] * 2,
    )
    assert [row.message_id for row in staged_df.collect()] == [0]
    quarantined = (
        Warehouse(spark, output)
        .table(messages.QUARANTINED)
        .orderBy("message_id")
        .collect()
    )
    assert [row.reason for row in quarantined] == [
        "missing_key",
        "unknown_user",
        "unknown_user",
    ]


def test_live_alerts_track_each_month_independently(worked_book, deliver):
    message_ids, seen_alerts = count(), []

    def ingest_and_get_alerts(*records):
        alert_log_df = deliver(
            "band-alerts",
            worked_book,
            [make_message(next(message_ids), "2025-02-05", row) for row in records],
        )
        new_alerts = [row for row in alert_log_df.collect() if row not in seen_alerts]
        seen_alerts.extend(new_alerts)
        return [
            (row.user_id, f"{row.txn_month:%Y-%m}", row.alert_type)
            for row in new_alerts
        ]

    def make_income(month, amount):
        return make_transaction(
            f"pay {month}", "u4", f"{month}-02", "transfer_in", amount, "credit"
        )

    def make_loans(month):
        return [
            make_transaction(
                f"loan {month} {n}", "u4", f"{month}-04", "payday_loan", 300
            )
            for n in range(2)
        ]

    # u1 is already CRITICAL at the end of the stored history, so it triggers no new alert.
    assert ingest_and_get_alerts(
        make_income("2025-01", 90), *make_loans("2025-01")
    ) == [("u4", "2025-01", "entered")]
    assert ingest_and_get_alerts(make_income("2025-02", 90)) == []
    assert ingest_and_get_alerts(make_income("2025-01", 9000)) == [
        ("u4", "2025-01", "cleared")
    ]
    # Late-arriving rows add an earlier month, whose low income also raises January's income volatility.
    late_alerts = ingest_and_get_alerts(
        make_income("2024-06", 90), *make_loans("2024-06")
    )
    assert sorted(late_alerts) == [
        ("u4", "2024-06", "entered"),
        ("u4", "2025-01", "entered"),
    ]


def test_open_alerts_cover_newly_at_risk_months(spark, odd_book):
    alert_log = sorted(
        collect_rows(streams.stream_live_band_alerts(spark, odd_book)),
        key=lambda row: row["version"],
    )
    open_alert_keys = set()
    for user_month, alerts in group_rows(alert_log, "user_id", "txn_month").items():
        for alert in alerts:
            if alert["alert_type"] == "cleared":
                open_alert_keys.remove(user_month)
            else:
                assert (
                    alert["alert_type"] == "escalated"
                    or user_month not in open_alert_keys
                )
                open_alert_keys.add(user_month)
    at_risk_before, at_risk_after = (
        group_rows(
            [
                row
                for row in scores
                if row["txn_month"] and row["stress_band"] in rules.AT_RISK_BANDS
            ],
            *USER_MONTH,
        )
        for scores in (
            run_duckdb_query(odd_book, "stress_scores"),
            run_duckdb_query(odd_book, "corrected_stress_scores"),
        )
    )
    assert (
        set()
        < at_risk_after.keys() - at_risk_before.keys()
        <= open_alert_keys
        < at_risk_after.keys()
    )
