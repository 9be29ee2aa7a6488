"""End-to-end CLI tests, from CSV ingestion to the intervention candidate list."""

from finstress.cli import main
from tests.by_hand import group_rows
from tests.support import assert_same_rows, run_duckdb_query, table_rows


def test_ingests_csv_files_and_lists_candidates(spark, small_book, tmp_path, capsys):
    lines_dir = str(tmp_path / "lines")
    warehouse_dir = str(tmp_path / "warehouse")
    for table, lines_table in (
        ("transactions", "transaction_csv_lines"),
        ("users", "user_csv_lines"),
    ):
        (tmp_path / table).mkdir()
        sorted_lines = sorted(
            table_rows(small_book, lines_table), key=lambda row: row["line_id"]
        )
        for (file_name,), rows in group_rows(sorted_lines, "file_name").items():
            text = "".join(f"{row['line_text'] or ''}\n" for row in rows)
            (tmp_path / table / file_name).write_text(text, encoding="utf-8")
        assert (
            main(
                [
                    "receive",
                    table,
                    "--source",
                    str(tmp_path / table),
                    "--output",
                    lines_dir,
                ]
            )
            == 0
        )
    assert main(["bootstrap", "--source", lines_dir, "--output", warehouse_dir]) == 0
    loaded_rows = table_rows(f"{warehouse_dir}/sources", "raw_transactions")
    assert_same_rows(loaded_rows, run_duckdb_query(small_book, "loaded_transactions"))

    capsys.readouterr()
    assert (
        main(
            ["candidates", "--source", warehouse_dir, "--bands", "LOW", "--count", "3"]
        )
        == 0
    )
    assert capsys.readouterr().out.count("LOW") == 3
    assert (
        main(
            [
                "sql",
                "SELECT * FROM cohort_health",
                "--source",
                warehouse_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert_same_rows(
        table_rows(str(tmp_path), "result"),
        run_duckdb_query(small_book, "loaded_cohort_health"),
    )


def test_daily_run_reports_all_failures_in_one_error(
    spark, worked_book, output, caplog
):
    assert main(["daily", "--source", worked_book, "--output", output]) == 1
    errors = [
        record.getMessage() for record in caplog.records if record.levelname == "ERROR"
    ]
    assert errors == [
        "validate raw_transactions: found 18; validate raw_users: found 4"
    ]


def test_query_writes_result_to_output(spark, worked_book, output):
    assert (
        main(["query", "kpi_summary", "--source", worked_book, "--output", output]) == 0
    )
    assert table_rows(output, "kpi_summary") == run_duckdb_query(
        worked_book, "kpi_summary"
    )


def test_queries_are_resolved_by_public_name(spark, worked_book, capsys):
    assert main(["query", "score_drivers", "--source", worked_book]) == 0
    assert "spend_pressure" in capsys.readouterr().out


def test_sql_reads_existing_target_and_panel_reads_warehouse(
    spark, worked_book, tmp_path, output
):
    layers_dir = str(tmp_path / "layers")
    results_dir = str(tmp_path / "results")
    assert main(["store-sources", "--source", worked_book, "--output", output]) == 0
    assert (
        main(["layers", "--source", output, "--output", layers_dir, "--target", "prod"])
        == 0
    )
    assert spark.catalog.dropTempView("prod_intermediate_stress_scores")
    query = "SELECT count(*) AS months FROM prod_intermediate_stress_scores"
    assert (
        main(
            [
                "sql",
                query,
                "--source",
                layers_dir,
                "--target",
                "prod",
                "--output",
                results_dir,
            ]
        )
        == 0
    )
    assert table_rows(results_dir, "result") == [{"months": 9}]

    assert main(["refresh", "--source", output, "--output", output]) == 0
    assert (
        main(
            [
                "panel",
                "radar",
                "--cohort",
                "gig_worker",
                "--source",
                output,
                "--output",
                results_dir,
            ]
        )
        == 0
    )
    assert [row["spend_pressure"] for row in table_rows(results_dir, "radar")] == [
        0.333
    ]
