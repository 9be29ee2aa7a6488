"""Command-line interface: one subcommand per job, each with a source directory and an output directory."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from finstress import rules
from finstress.functions.sql_helpers import register_sql_helpers
from finstress.operators import quality, worklists
from finstress.plans import (
    backfill,
    incremental,
    layers,
    loading,
    refresh,
    training,
    upserts,
)
from finstress.plans.dashboard import PANELS, Dashboard, write_extracts
from finstress.plans.models import Models
from finstress.plans.runs import RunInProgress, RunOptions, RunStopped
from finstress.queries import (
    dashboard,
    estimates,
    feeds,
    jobs,
    models,
    streams,
    studies,
)
from finstress.queries import quality as quality_queries
from finstress.session import build_session
from finstress.sources.csv_lines import read_csv_lines
from finstress.sources.exports import export_csv
from finstress.sources.tables import read_history, read_source, write_source
from finstress.sources.warehouse import Warehouse
from finstress.streaming.catalog import STREAMING_JOBS
from finstress.streaming.sink import WarehouseSink

log = logging.getLogger("finstress")

_MAX_DISPLAY_ROWS = 100

_QUERIES = {
    name: function
    for module in (
        models,
        dashboard,
        quality_queries,
        jobs,
        feeds,
        streams,
        studies,
        estimates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
_UPSERT_TABLES = {"transactions": upserts.TRANSACTIONS, "users": upserts.USERS}
_CLASSIFIERS = {
    "stress-periods": training.classify_stress_periods,
    "next-month": training.predict_next_month,
    "cohorts": training.classify_cohorts,
}
_TRAINING_JOBS = {
    **_CLASSIFIERS,
    "segments": training.segment_users,
    "unusual-spending": training.flag_unusual_spending,
    "active-users": training.sketch_active_users,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if checks failed or the run did not finish; other errors propagate."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except (quality.QualityError, RunInProgress, RunStopped) as error:
        log.error("%s", error)
        return 1
    return 0


def _daily(spark: SparkSession, options: Namespace) -> None:
    """Validate the sources, then rebuild, store, check and export the marts."""
    min_counts = quality.Minimums(
        options.min_transactions, options.min_users, options.min_cohorts
    )
    run_options = RunOptions(
        retry_seconds=options.retry_seconds, stop_after=options.stop_after
    )
    report = refresh.daily_refresh(
        spark, options.source, options.output, min_counts, run_options
    )
    _show(report)
    refresh.require_success(report)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the three marts, skipping the volume gate, quality checks and exports."""
    refresh.refresh_summary(
        refresh.refresh_marts(spark, options.source, options.output)
    ).show(vertical=True)


def _layers(spark: SparkSession, options: Namespace) -> None:
    """Build the staging, intermediate and mart layers for a target."""
    layers.build_layers(spark, options.source, options.output, options.target)


def _check(spark: SparkSession, options: Namespace) -> None:
    """Run the volume gate and the source tests."""
    history = read_history(spark, options.source)
    quality.require_passed(
        quality.source_volume_gate(*history), quality.source_tests(*history)
    )


def _receive(spark: SparkSession, options: Namespace) -> None:
    """Ingest a directory of CSV files into a table of raw lines for the load and bootstrap commands."""
    raw_table = loading.CSV_SOURCE_TABLES[_UPSERT_TABLES[options.table].name]
    write_source(read_csv_lines(spark, options.source), options.output, raw_table)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load raw CSV lines into a typed source table and quarantine invalid records."""
    loading.load_delivery(
        spark, options.source, _UPSERT_TABLES[options.table].name, options.output
    )


def _bootstrap(spark: SparkSession, options: Namespace) -> None:
    """Initialize a warehouse from raw CSV lines, unless a complete one already exists."""
    refresh.refresh_summary(
        loading.bootstrap_warehouse(spark, options.source, options.output)
    ).show(vertical=True)


def _export_users(spark: SparkSession, options: Namespace) -> None:
    """Export the user table as CSV."""
    export_csv(read_source(spark, options.source, "raw_users"), options.output, "users")


def _extracts(spark: SparkSession, options: Namespace) -> None:
    """Write the six dashboard extracts; the source is a refreshed warehouse."""
    _show(write_extracts(Warehouse(spark, options.source), options.output))


def _candidates(spark: SparkSession, options: Namespace) -> None:
    """List the highest-priority intervention candidates; the source is a refreshed warehouse."""
    profiles_df = Warehouse(spark, options.source).table("user_risk_profile")
    candidates_df = worklists.intervention_candidates(
        profiles_df, options.bands, options.cohorts, options.count
    )
    candidates_df.show(options.count, truncate=False)


def _panel(spark: SparkSession, options: Namespace) -> None:
    """Serve one dashboard panel; the source is a refreshed warehouse."""
    panels = Dashboard(
        Warehouse(spark, options.source),
        options.cohort,
        options.bands,
        options.cohorts,
        options.count,
    )
    _write_or_show(getattr(panels, options.name)(), options.output, options.name)


def _store_sources(spark: SparkSession, options: Namespace) -> None:
    """Copy transactions and users into a warehouse for use as the source of the daily, layers and query commands."""
    upserts.store_sources(spark, options.source, options.output)


def _upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert the selected change feed (default: both) into the warehouse's transaction and user tables."""
    tables = [
        table for name, table in _UPSERT_TABLES.items() if options.table in (name, None)
    ]
    upserts.store_sources(spark, options.source, options.output)
    upserts.merge_feeds(spark, options.source, options.output, tables)


def _user_history(spark: SparkSession, options: Namespace) -> None:
    """Apply the user change feed to the stored history of cohorts, states and declared incomes."""
    upserts.record_user_history(spark, options.source, options.output)


def _expired(spark: SparkSession, options: Namespace) -> None:
    """List warehouse directories that the retained versions no longer reference."""
    for directory in Warehouse(spark, options.source).expired(options.keep_versions):
        print(directory)


def _follow_feeds(spark: SparkSession, options: Namespace) -> None:
    """Update stored scores, marts and band alerts from both change feeds, rescoring only affected users."""
    warehouse = incremental.apply_feeds(
        spark, options.source, options.output, incremental.KEEP_ALL
    )
    refresh.refresh_summary(warehouse).show(vertical=True)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill a range of months in the score archive from corrected transactions."""
    backfill.backfill_months(
        spark, options.source, options.output, options.first, options.last
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on files arriving in the inbox directory."""
    sink = WarehouseSink(options.output, options.every)
    STREAMING_JOBS[options.job].start(
        spark, options.inbox, options.source, sink
    ).awaitTermination()


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train a model and save it with its results in the output directory."""
    write_source(
        _TRAINING_JOBS[options.model](spark, options.source, options.output),
        options.output,
        options.model,
    )


def _predict(spark: SparkSession, options: Namespace) -> None:
    """Apply the latest classifier saved in the output directory and write its predictions there."""
    predictions_df = _CLASSIFIERS[options.model](
        spark, options.source, options.output, retrain=False
    )
    write_source(predictions_df, options.output, options.model)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query and write the result, or show its first rows if no output directory is given."""
    _write_or_show(
        _QUERIES[options.name](spark, options.source), options.output, options.name
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL over a built target's layers, a warehouse's stored tables, or the seven models of a source directory."""
    if options.target:
        layers.open_layers(spark, options.source, options.target)
    else:
        warehouse = Warehouse(spark, options.source)
        (
            warehouse if warehouse.tables else Models.read(spark, options.source)
        ).register_views()
    register_sql_helpers(spark)
    _write_or_show(spark.sql(options.statement), options.output, "result")


def _write_or_show(df: DataFrame, output_dir: str | None, name: str) -> None:
    if output_dir:
        write_source(df, output_dir, name)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="finstress", description="Financial-stress analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str,
        command: Callable[[SparkSession, Namespace], None],
        output: str = "required",
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("--source", required=True, help="folder to read")
        if output != "none":
            subparser.add_argument(
                "--output", required=output == "required", help="folder to write to"
            )
        return subparser

    daily_parser = add("daily", _daily)
    daily_parser.add_argument(
        "--min-transactions", type=int, default=quality.Minimums.transactions
    )
    daily_parser.add_argument("--min-users", type=int, default=quality.Minimums.users)
    daily_parser.add_argument(
        "--min-cohorts", type=int, default=quality.Minimums.cohorts
    )
    daily_parser.add_argument(
        "--retry-seconds", type=float, default=RunOptions.retry_seconds
    )
    daily_parser.add_argument(
        "--stop-after",
        metavar="STEP",
        help="pause after a step such as validate, store or check",
    )

    add("refresh", _refresh)
    add("layers", _layers).add_argument(
        "--target", choices=layers.TARGETS, default="dev"
    )
    add("check", _check, output="none")
    add("receive", _receive).add_argument("table", choices=_UPSERT_TABLES)
    add("load", _load).add_argument("table", choices=_UPSERT_TABLES)
    add("bootstrap", _bootstrap)
    add("export-users", _export_users)
    add("extracts", _extracts)

    panel_parser = add("panel", _panel, output="optional")
    panel_parser.add_argument("name", choices=PANELS)
    panel_parser.add_argument(
        "--cohort", help="the cohort of chosen_trend and radar; by default the first"
    )
    for worklist_parser in (
        add("candidates", _candidates, output="none"),
        panel_parser,
    ):
        worklist_parser.add_argument(
            "--bands", nargs="*", choices=rules.BANDS, default=list(rules.AT_RISK_BANDS)
        )
        worklist_parser.add_argument("--cohorts", nargs="*")
        worklist_parser.add_argument(
            "--count", type=int, default=worklists.DEFAULT_WORKLIST_SIZE
        )

    add("store-sources", _store_sources)
    add("upsert", _upsert).add_argument("table", nargs="?", choices=_UPSERT_TABLES)
    add("user-history", _user_history)
    add("expired", _expired, output="none").add_argument(
        "--keep-versions", type=int, required=True
    )
    add("follow-feeds", _follow_feeds)

    backfill_parser = add("backfill", _backfill)
    backfill_parser.add_argument(
        "--first", type=_month, required=True, metavar="YYYY-MM"
    )
    backfill_parser.add_argument(
        "--last", type=_month, required=True, metavar="YYYY-MM"
    )

    stream_parser = add("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="folder with one sub-folder of arriving files per table",
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; else stop when caught up",
    )

    add("train", _train).add_argument("model", choices=_TRAINING_JOBS)
    add("predict", _predict).add_argument("model", choices=_CLASSIFIERS)

    query_parser = add("query", _query, output="optional")
    query_parser.add_argument("name", choices=_QUERIES, metavar="NAME")
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:28} {function.__doc__}" for name, function in _QUERIES.items()
    )

    sql_parser = add("sql", _sql, output="optional")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--target",
        choices=layers.TARGETS,
        help="the source is the output folder of layers",
    )
    return parser
