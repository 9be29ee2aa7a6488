"""An archive of published scores partitioned by month, and a backfill job that restates a range of months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day, lit
from pyspark.sql.types import DateType, DoubleType, StringType

from finstress.cluster.folders import HadoopPath
from finstress.cluster.scratch import ScratchSpace
from finstress.operators.feeds import apply_feed
from finstress.operators.scores import score_transactions
from finstress.plans.runs import exclusive
from finstress.plans.upserts import TRANSACTIONS
from finstress.sources.schemas import schema_of
from finstress.sources.tables import read_history, read_source

_ARCHIVE = "monthly_scores"
_ARCHIVE_SCHEMA = schema_of(
    user_id=StringType(),
    txn_month=DateType(),
    cohort=StringType(),
    monthly_income=DoubleType(),
    monthly_spend=DoubleType(),
    behavioral_stress_score=DoubleType(),
    stress_band=StringType(),
    stress_score_delta=DoubleType(),
    rolling_3m_avg_stress=DoubleType(),
)


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    """Read all archived scores."""
    return (
        spark.read.schema(_ARCHIVE_SCHEMA)
        .parquet(f"{output}/{_ARCHIVE}")
        .select(*_ARCHIVE_SCHEMA.names)
    )


def backfill_months(
    spark: SparkSession, source: str, output: str, start_month: date, end_month: date
) -> DataFrame:
    """Restate ``start_month`` through ``end_month`` with the transaction feed applied; return the full archive.

    If no complete archive exists, it is first built from the history alone. Restated scores use each user's full
    prior history, but partitions outside the range are not modified. A failed backfill is safe to rerun.
    """
    months = _month_range(start_month, end_month)
    transactions, users = read_history(spark, source)
    archive = HadoopPath(spark, output) / _ARCHIVE
    completion_marker = HadoopPath(spark, output) / f"{_ARCHIVE}.complete"
    with exclusive(spark, output), ScratchSpace(spark, "backfill") as scratch:
        if not completion_marker.exists():
            _write_by_month(
                _compute_archive_scores(transactions, users),
                archive,
                overwrite="static",
            )
            completion_marker.touch()

        corrected = apply_feed(
            transactions,
            read_source(spark, source, TRANSACTIONS.feed),
            TRANSACTIONS.key,
        )
        scoring_input = corrected.filter(
            col("transaction_date") <= last_day(lit(end_month))
        )
        restated = scratch.keep(
            _compute_archive_scores(scoring_input, users).filter(
                col("txn_month") >= months[0]
            )
        )
        _write_by_month(restated, archive, overwrite="dynamic")

        # Dynamic partition overwrite skips months that no longer have any rows, so clear those explicitly.
        non_empty_months = {
            row.txn_month for row in restated.select("txn_month").distinct().collect()
        }
        for month in months:
            partition = archive / f"txn_month={month}"
            if month not in non_empty_months and partition.exists():
                restated.drop("txn_month").filter("false").write.parquet(
                    partition.path, mode="overwrite"
                )
    return read_archive(spark, output)


def _month_range(start: date, end: date) -> list[date]:
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    if not month_indices:
        raise ValueError(
            f"the first month, {start:%Y-%m}, is after the last, {end:%Y-%m}"
        )
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def _compute_archive_scores(transactions: DataFrame, users: DataFrame) -> DataFrame:
    return score_transactions(transactions, users).select(*_ARCHIVE_SCHEMA.names)


def _write_by_month(scores: DataFrame, archive: HadoopPath, overwrite: str) -> None:
    """Write scores partitioned by month. Rebalancing yields few, evenly sized files and splits large months across tasks."""
    writer = scores.hint("rebalance", "txn_month").write.option(
        "partitionOverwriteMode", overwrite
    )
    writer.parquet(archive.path, mode="overwrite", partitionBy="txn_month")
