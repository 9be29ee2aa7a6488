"""Full mart refresh, either on demand or as a daily run with validation, quality checks and exports."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import LongType, StringType

from finstress.cluster.concurrency import run_concurrently
from finstress.operators import quality
from finstress.operators.marts import MARTS
from finstress.operators.reports import ordered_report
from finstress.operators.worklists import top_risk_users
from finstress.plans.models import Models
from finstress.plans.runs import Run, RunOptions, read_last_run_identity, open_run
from finstress.plans.upserts import TRANSACTIONS, USERS
from finstress.sources.exports import export_json
from finstress.sources.schemas import schema_of
from finstress.sources.tables import count_rows, fingerprint, create_report_df
from finstress.sources.warehouse import Warehouse

_REPORT_SCHEMA = schema_of(
    step=StringType(), item=StringType(), observed=LongType(), status=StringType()
)
_MART_SIZES = {"cohort_health_rows": LongType(), "user_risk_profile_rows": LongType()}
_REPORT_ITEMS = {
    "validate": ("raw_transactions", "raw_users"),
    "store": tuple(MARTS),
    "check": ("score_present", "score_range", "cohort_coverage"),
    "export": ("kpi_summary", "cohort_health", "user_risk"),
}

# Maps each report item of a step to (observed value, passed).
StepResults = Mapping[str, tuple[int, bool]]


def store_marts(run: Run, warehouse: Warehouse, models: Models) -> None:
    """Write the scores and the three marts and publish them together, leaving other tables unchanged.

    Transactions are scanned once to compute the scores; each mart reads only the score columns it needs.
    """

    def write_table(name: str) -> dict:
        df = (
            MARTS[name](warehouse.table("stress_scores"))
            if name in MARTS
            else models.stress_scores
        )
        warehouse.replace(name, df)
        return warehouse.tables[name]

    # Each step returns its table's location, so a resumed run can publish tables written by a previous attempt.
    warehouse.tables["stress_scores"] = run.step(
        "store-stress_scores", partial(write_table, "stress_scores")
    )
    warehouse.tables.update(
        zip(
            MARTS,
            run.steps({f"store-{name}": partial(write_table, name) for name in MARTS}),
        )
    )
    run.step("publish", warehouse.publish)


def refresh_marts(
    spark: SparkSession, source: str, output: str, options: RunOptions = RunOptions()
) -> Warehouse:
    """Register the seven models as views and rebuild the marts, without validation, quality checks or exports."""
    models = Models.read(spark, source)
    models.register_views()
    with open_run(spark, output, identity=None, options=options) as run:
        warehouse = Warehouse(spark, output)
        store_marts(run, warehouse, models)
    return warehouse


def refresh_summary(warehouse: Warehouse) -> DataFrame:
    """Return a single row with each mart's row count and the stored KPIs."""
    return warehouse.table("kpi_summary").select(
        *(_row_count_subquery(warehouse, name).alias(f"{name}_rows") for name in MARTS),
        "*",
    )


def summarize_daily_run(warehouse: Warehouse, report_df: DataFrame) -> DataFrame:
    """Return a single row with the last daily run's status, row counts and KPIs.

    The warehouse must contain its own source tables. ``status`` is ``ok`` or the name of the failed step.
    If source validation failed, no marts were written and their columns are null.
    """
    report_rows = report_df.collect()
    status = next((row.step for row in report_rows if row.status == "failed"), "ok")
    source_counts = _source_row_counts(warehouse, report_rows)
    quarantine_tables = [
        table.quarantine
        for table in (TRANSACTIONS, USERS)
        if table.quarantine in warehouse.tables
    ]
    if status == "validate":
        kpi_schema = Models.read(
            warehouse.spark, warehouse.folder.path
        ).kpi_summary.schema
        summary_df = create_report_df(
            warehouse.spark,
            [{}],
            schema_of(**_MART_SIZES, **{f.name: f.dataType for f in kpi_schema}),
        )
    else:
        summary_df = refresh_summary(warehouse).drop("kpi_summary_rows")
    return summary_df.select(
        lit(status).alias("status"),
        source_counts[TRANSACTIONS.name].alias("transaction_rows"),
        source_counts[USERS.name].alias("user_rows"),
        sum(
            (_row_count_subquery(warehouse, name) for name in quarantine_tables),
            lit(0).cast("bigint"),
        ).alias("quarantined_messages"),
        "*",
    )


def _source_row_counts(
    warehouse: Warehouse, report_rows: list[Row]
) -> dict[str, Column]:
    """Return the source tables' row counts, reusing the validation counts if the input fingerprint is unchanged."""
    source_tables = _REPORT_ITEMS["validate"]
    if read_last_run_identity(warehouse.folder).get("input") == fingerprint(
        warehouse.spark, warehouse.folder.path, *source_tables
    ):
        return {
            row.item: lit(row.observed).cast("bigint")
            for row in report_rows
            if row.step == "validate"
        }
    return {name: _row_count_subquery(warehouse, name) for name in source_tables}


def _row_count_subquery(warehouse: Warehouse, table_name: str) -> Column:
    return warehouse.table(table_name).agg(count("*")).scalar()


def export_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write the three JSON exports from the stored marts to the warehouse's ``exports`` directory."""
    exports = {
        "kpi_summary": warehouse.table("kpi_summary"),
        "cohort_health": ordered_report(
            warehouse.table("cohort_health"), "cohort", "txn_month"
        ),
        "user_risk": top_risk_users(warehouse.table("user_risk_profile")).drop(
            "priority_rank"
        ),
    }
    export_dir = (warehouse.folder / "exports").path
    writers = (
        partial(export_json, df, export_dir, name) for name, df in exports.items()
    )
    return dict(zip(exports, run_concurrently(warehouse.spark, *writers)))


def daily_refresh(
    spark: SparkSession,
    source: str,
    output: str,
    min_counts: quality.Minimums = quality.Minimums(),
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Validate the sources, then rebuild, check and export the marts. Return the run report.

    All items in a step are evaluated; if any fails, the remaining steps are skipped. The full history is rescored
    to include late-arriving rows. An interrupted run resumes where it stopped unless its input has changed.
    ``source`` may be a warehouse with its own source tables, including ``output`` itself.
    """
    identity = {
        "job": "daily",
        "input": fingerprint(spark, source, *_REPORT_ITEMS["validate"]),
        **asdict(min_counts),
    }
    results_by_step: dict[str, StepResults] = {}
    with open_run(spark, output, identity, options) as run:
        steps = _run_daily_steps(
            run, Warehouse(spark, output), Models.read(spark, source), min_counts
        )
        for step, results in zip(_REPORT_ITEMS, steps):
            results_by_step[step] = results
            if not all(passed for _, passed in results.values()):
                break
    return _build_report(spark, results_by_step)


def _run_daily_steps(
    run: Run, warehouse: Warehouse, models: Models, min_counts: quality.Minimums
) -> Iterator[StepResults]:
    """Run the daily steps lazily, yielding the results of each."""
    volume_checks_df = quality.source_volume_gate(
        models.transactions, models.users, min_counts
    )
    volume_results = run.step(
        "validate", lambda: _collect_check_results(volume_checks_df, "table_name")
    )
    yield volume_results

    transaction_count, _ = volume_results[TRANSACTIONS.name]
    models = Models(
        models.transactions, models.users, transaction_count=transaction_count
    )
    models.register_views()
    store_marts(run, warehouse, models)
    mart_dfs = {name: warehouse.table(name) for name in MARTS}
    yield run.step("store", lambda: _collect_row_counts(mart_dfs))

    output_checks_df = quality.output_quality_checks(
        mart_dfs["user_risk_profile"], mart_dfs["cohort_health"], min_counts
    )
    yield run.step(
        "check", lambda: _collect_check_results(output_checks_df, "check_name")
    )

    yield run.step("export", lambda: _collect_row_counts(export_marts(warehouse)))


def require_success(report_df: DataFrame) -> None:
    """Raise a ``QualityError`` listing all failed items in a daily report, if there are any."""
    failed_rows = report_df.filter("status = 'failed'").collect()
    if failed_rows:
        raise quality.QualityError(
            "; ".join(
                f"{row.step} {row.item}: found {row.observed}" for row in failed_rows
            )
        )


def _collect_check_results(checks_df: DataFrame, item_column: str) -> StepResults:
    return {row[item_column]: (row.observed, row.passed) for row in checks_df.collect()}


def _collect_row_counts(tables: Mapping[str, DataFrame]) -> StepResults:
    return {row.dataset: (row.row_count, True) for row in count_rows(tables).collect()}


def _build_report(
    spark: SparkSession, results_by_step: Mapping[str, StepResults]
) -> DataFrame:
    report_rows = []
    for step, items in _REPORT_ITEMS.items():
        for item in items:
            observed, status = None, "skipped"
            if step in results_by_step:
                observed, passed = results_by_step[step][item]
                status = "ok" if passed else "failed"
            report_rows.append(
                {"step": step, "item": item, "observed": observed, "status": status}
            )
    return create_report_df(spark, report_rows, _REPORT_SCHEMA)
