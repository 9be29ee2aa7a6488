"""Load raw CSV data into typed source tables and bootstrap a warehouse from them."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from finstress.cluster.concurrency import run_concurrently
from finstress.cluster.scratch import ScratchSpace
from finstress.operators.marts import MARTS
from finstress.plans.models import Models
from finstress.plans.refresh import store_marts
from finstress.plans.runs import RunOptions, open_run
from finstress.sources.csv_lines import enforce_unique_key, parse_lines
from finstress.sources.schemas import SOURCE_SCHEMAS
from finstress.sources.tables import count_rows, fingerprint, read_source, write_source
from finstress.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each source table to the table of raw CSV lines it is loaded from.
CSV_SOURCE_TABLES = {
    "raw_transactions": "transaction_csv_lines",
    "raw_users": "user_csv_lines",
}


@dataclass(frozen=True)
class LoadResult:
    """A load's records and quarantined rejects, read back from storage, with ``loaded`` and ``rejected`` counts."""

    records: DataFrame
    rejects: DataFrame
    counts: dict[str, int]


def load_table(lines: DataFrame, table: str, output: str) -> LoadResult:
    """Overwrite a source table in ``output`` with the valid records, and its quarantine table with the rejects."""
    schema = SOURCE_SCHEMAS[table]
    with ScratchSpace(lines.sparkSession, "load") as scratch:
        records, rejects = enforce_unique_key(
            scratch.keep(parse_lines(lines, schema)), key=schema.names[0]
        )
        rejects = rejects.select(lit(CSV_SOURCE_TABLES[table]).alias("table_name"), "*")
        records, rejects = run_concurrently(
            lines.sparkSession,
            partial(write_source, records, output, table),
            partial(
                write_source, rejects, f"{output}/quarantine", CSV_SOURCE_TABLES[table]
            ),
        )
    counts = dict(count_rows({"loaded": records, "rejected": rejects}).collect())
    log.info(
        "%s: %d lines loaded, %d rejected", table, counts["loaded"], counts["rejected"]
    )
    return LoadResult(records, rejects, counts)


def load_delivery(
    spark: SparkSession, source: str, table: str, output: str
) -> LoadResult:
    """Load one source table from its raw CSV lines in ``source``."""
    return load_table(
        read_source(spark, source, CSV_SOURCE_TABLES[table]), table, output
    )


def bootstrap_warehouse(
    spark: SparkSession, source: str, output: str, options: RunOptions = RunOptions()
) -> Warehouse:
    """Build a warehouse from raw CSV data unless a complete one exists. An interrupted build is resumed.

    The typed tables are written to ``<output>/sources``, which later refreshes can use as their source folder.
    """
    existing = Warehouse(spark, output)
    if MARTS.keys() <= existing.tables.keys():
        return existing

    sources_path = f"{output}/sources"

    def load(table: str) -> dict[str, int]:
        return load_delivery(spark, source, table, sources_path).counts

    run_identity = {
        "job": "bootstrap",
        "input": fingerprint(spark, source, *CSV_SOURCE_TABLES.values()),
    }
    with open_run(spark, output, run_identity, options) as run:
        run.steps(
            {f"load-{table}": partial(load, table) for table in CSV_SOURCE_TABLES}
        )
        warehouse = Warehouse(spark, output)
        store_marts(run, warehouse, Models.read(spark, sources_path))
    return warehouse
