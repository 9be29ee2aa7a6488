"""Tests for CSV ingestion and export. Invalid lines come from the synthetic edge-case dataset (``odd_book``)."""

import csv
from datetime import date
from pathlib import Path

import pytest

from finstress.plans import loading
from finstress.plans.runs import RunOptions, RunStopped
from finstress.sources.csv_lines import read_csv_lines
from finstress.sources.exports import export_csv
from finstress.sources.tables import read_source
from tests.support import (
    assert_same_rows,
    collect_rows_by_key,
    get_data_file_mtimes,
    run_duckdb_query,
    table_rows,
)


def test_each_line_is_loaded_or_rejected_with_first_failure_reason(
    spark, odd_book, output
):
    result = loading.load_delivery(spark, odd_book, "raw_transactions", output)
    records = collect_rows_by_key("transaction_id", result.records)
    assert sorted(records) == ["c1", "c2", "c3", "c4", "c5", "c6"]
    assert list(records["c2"].values()) == [
        "c2",
        "v1",
        date(2024, 2, 29),
        'A "B", C',
        "rent",
        0,
        "debit",
        False,
        None,
    ]
    assert list(records["c3"].values())[3:] == [
        " spaced ",
        "transfer_in",
        7,
        "credit",
        True,
        "line\nbreak",
    ]
    assert records["c6"]["transaction_date"] == date(2024, 4, 1)

    rejects = result.rejects.orderBy("line_id").collect()
    assert [row.reason for row in rejects] == [
        *["duplicate_key"] * 2,
        *["bad_value"] * 8,
        "missing_key",
        "bad_value",
        *["malformed"] * 6,
    ]
    assert [row.kept_line_id for row in rejects] == [3, 3] + [None] * 16
    assert result.counts == {"loaded": 6, "rejected": 18}


def test_users_round_trip_through_csv(spark, small_book, output):
    users_df = read_source(spark, small_book, "raw_users")
    export_csv(users_df.limit(3), output, "users")
    export_csv(users_df.repartition(3), output, "users")
    result = loading.load_table(
        read_csv_lines(spark, f"{output}/users"), "raw_users", output
    )
    assert result.counts["rejected"] == 0
    assert_same_rows(result.records, run_duckdb_query(small_book, "exported_users"))


def test_export_writes_standard_csv(spark, odd_book, output):
    export_csv(
        read_source(spark, odd_book, "raw_users").repartition(2), output, "users"
    )
    rows = []
    for path in get_data_file_mtimes(output):
        with open(path, newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file, strict=True)
    assert {row["user_id"]: (row["cohort"], row["state"]) for row in rows} == {
        row["user_id"]: (row["cohort"] or "", row["state"] or "")
        for row in table_rows(odd_book, "raw_users")
    }


def test_lines_are_numbered_in_order_across_files_and_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    lines = [
        (name, f"{name} line {n}")
        for name, line_count in (("a.csv", 100), ("b.csv", 700))
        for n in range(line_count)
    ]
    for name in ("b.csv", "a.csv"):
        (tmp_path / name).write_text(
            "".join(f"{text}\n" for file_name, text in lines if file_name == name)
        )
    numbered_lines = read_csv_lines(spark, str(tmp_path)).collect()
    assert [tuple(row) for row in numbered_lines] == [
        (line_id, *line) for line_id, line in enumerate(lines, 1)
    ]


def test_bootstrap_resumes_interrupted_run_and_rerun_is_noop(spark, small_book, output):
    with pytest.raises(RunStopped):
        loading.bootstrap_warehouse(
            spark, small_book, output, RunOptions(stop_after="load-raw_transactions")
        )
    partial_run_mtimes = get_data_file_mtimes(output)
    loading.bootstrap_warehouse(spark, small_book, output)
    assert (
        partial_run_mtimes
        and partial_run_mtimes.items() < get_data_file_mtimes(output).items()
    )

    completed_run_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(output).rglob("*")
    }
    warehouse = loading.bootstrap_warehouse(spark, small_book, output)
    assert {
        path: path.stat().st_mtime_ns for path in Path(output).rglob("*")
    } == completed_run_mtimes
    assert_same_rows(
        warehouse.table("cohort_health"),
        run_duckdb_query(small_book, "loaded_cohort_health"),
    )
