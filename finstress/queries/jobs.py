"""Queries that run the refresh, load and export jobs from scratch and return their output."""

from __future__ import annotations

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from finstress.cluster.concurrency import run_concurrently
from finstress.cluster.scratch import create_scratch_dir
from finstress.operators.worklists import top_risk_users
from finstress.plans import dashboard, layers, loading, refresh, upserts
from finstress.plans.models import Models
from finstress.plans.runs import RunOptions, RunStopped
from finstress.session import create_isolated_session
from finstress.sources.exports import export_csv
from finstress.sources.tables import read_source, create_report_df
from finstress.sources.warehouse import Warehouse


def daily_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Validate the sources, then rebuild, check and export the marts. Return the run report."""
    return refresh.daily_refresh(spark, source, create_scratch_dir(spark, "daily"))


def daily_refresh_restart(spark: SparkSession, source: str) -> DataFrame:
    """Simulate a restart: stop the daily run between two marts, resume it, and return the stored profiles."""
    output = create_scratch_dir(spark, "restart")
    with suppress(RunStopped):
        refresh.daily_refresh(
            spark, source, output, options=RunOptions(stop_after="store-cohort_health")
        )
    refresh.daily_refresh(spark, source, output)
    warehouse = Warehouse(spark, output)
    if not warehouse.tables:
        # The sources failed the volume check, so nothing was published.
        return Models.read(spark, source).user_risk_profile.filter("false")
    return warehouse.table("user_risk_profile")


def daily_refresh_from_feeds(spark: SparkSession, source: str) -> DataFrame:
    """Summarize two daily runs on one warehouse's stored sources, before and after merging both feeds."""
    output = create_scratch_dir(spark, "days")
    summary_dfs = []
    for run_number, prepare_sources in enumerate(
        (upserts.store_sources, upserts.merge_feeds), start=1
    ):
        prepare_sources(spark, source, output)
        report_df = refresh.daily_refresh(spark, output, output)
        summary_df = refresh.summarize_daily_run(Warehouse(spark, output), report_df)
        summary_dfs.append(summary_df.select(lit(run_number).alias("run_number"), "*"))
    return reduce(DataFrame.union, summary_dfs)


def refresh_marts(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the three marts, and return their row counts with the platform KPIs."""
    return refresh.refresh_summary(_build_scratch_marts(spark, source))


def layered_model_build(spark: SparkSession, source: str) -> DataFrame:
    """Build the three layers for the dev target, and return its stored 20-column profiles."""
    return layers.build_layers(
        spark, source, create_scratch_dir(spark, "layers")
    ).table("user_risk_profile")


def reopen_model_layers(spark: SparkSession, source: str) -> DataFrame:
    """Describe a built target's models from a new session, before and after merging the feeds into its sources."""
    sources_dir = create_scratch_dir(spark, "sources")
    output = create_scratch_dir(spark, "layers")
    report_rows = []
    upserts.store_sources(spark, source, sources_dir)
    phases = {
        "built": partial(layers.build_layers, spark, sources_dir, output),
        "fed": partial(upserts.merge_feeds, spark, source, sources_dir),
    }
    for phase, run_phase in phases.items():
        run_phase()
        layers_df = layers.describe_layers(
            create_isolated_session(spark), output
        ).select(lit(phase).alias("phase"), "*")
        report_rows += layers_df.toArrow().to_pylist()
    return create_report_df(spark, report_rows, layers_df.schema)


def export_marts_json(spark: SparkSession, source: str) -> DataFrame:
    """Write the three JSON exports, then read back the top-risk users and return them with their export positions."""
    exported_df = refresh.export_marts(_build_scratch_marts(spark, source))["user_risk"]
    return top_risk_users(exported_df).withColumnRenamed(
        "priority_rank", "export_position"
    )


def dashboard_extracts(spark: SparkSession, source: str) -> DataFrame:
    """Write the six dashboard extracts from a single refresh, and return their row counts."""
    return dashboard.write_extracts(
        _build_scratch_marts(spark, source), create_scratch_dir(spark, "extracts")
    )


def dashboard_panels(spark: SparkSession, source: str) -> DataFrame:
    """Return the metrics for all dashboard panels, using the stored marts and scores from a single refresh."""
    return dashboard.Dashboard(_build_scratch_marts(spark, source)).all_panels()


def export_users_csv(spark: SparkSession, source: str) -> DataFrame:
    """Export the users to CSV, then read back and return the exported data."""
    return export_csv(
        read_source(spark, source, "raw_users"),
        create_scratch_dir(spark, "export"),
        "users",
    )


def load_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the transaction CSV lines, and return the typed table."""
    return loading.load_delivery(
        spark, source, "raw_transactions", create_scratch_dir(spark, "load")
    ).records


def load_users(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the user CSV lines, and return the typed table."""
    return loading.load_delivery(
        spark, source, "raw_users", create_scratch_dir(spark, "load")
    ).records


def load_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Ingest both CSV sources, and return every quarantined line with its rejection reason."""
    output = create_scratch_dir(spark, "load")
    load_tasks = (
        partial(loading.load_delivery, spark, source, table, output)
        for table in loading.CSV_SOURCE_TABLES
    )
    transactions_result, users_result = run_concurrently(spark, *load_tasks)
    return transactions_result.rejects.union(users_result.rejects)


def bootstrap_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Build the initial warehouse from the CSV sources, and return its cohort health mart."""
    return loading.bootstrap_warehouse(
        spark, source, create_scratch_dir(spark, "bootstrap")
    ).table("cohort_health")


def _build_scratch_marts(spark: SparkSession, source: str) -> Warehouse:
    return refresh.refresh_marts(spark, source, create_scratch_dir(spark, "marts"))
