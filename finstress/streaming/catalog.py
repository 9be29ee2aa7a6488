"""Registry of streaming jobs and the inbox tables they read."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from finstress.plans import incremental
from finstress.plans.upserts import TRANSACTIONS, USERS
from finstress.sources.warehouse import Warehouse
from finstress.streaming import inbox, messages, transactions
from finstress.streaming.sink import WarehouseSink


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job with its input and output tables. ``run`` takes the input streams, a source folder and a sink."""

    run: Callable[..., StreamingQuery]
    streams: tuple[str, ...]
    result: str

    def start(
        self, spark: SparkSession, inbox_folder: str, source: str, sink: WarehouseSink
    ) -> StreamingQuery:
        """Start or resume the job on the files that arrive in an inbox."""
        return self.run(
            *(inbox.read_inbox(spark, inbox_folder, table) for table in self.streams),
            source,
            sink,
        )

    def replay(self, spark: SparkSession, source: str, output: str) -> DataFrame:
        """Replay the source tables through the job and return its final output table."""
        sink = WarehouseSink(output)
        inbox.replay(
            spark,
            source,
            self.streams,
            lambda folder: self.start(spark, folder, source, sink),
        )
        return Warehouse(spark, output).table(self.result)


STREAMING_JOBS = {
    "monthly-cashflow": StreamingJob(
        transactions.start_monthly_cashflow, (TRANSACTIONS.name,), transactions.CASHFLOW
    ),
    "payday-alerts": StreamingJob(
        transactions.start_payday_alerts,
        (TRANSACTIONS.name,),
        transactions.PAYDAY_ALERTS,
    ),
    "cohort-spend": StreamingJob(
        transactions.start_cohort_spend, (TRANSACTIONS.name,), transactions.COHORT_SPEND
    ),
    "spend-velocity": StreamingJob(
        transactions.start_spend_velocity, (TRANSACTIONS.name,), transactions.VELOCITY
    ),
    "staging": StreamingJob(
        messages.start_staging, (TRANSACTIONS.feed,), messages.STAGED
    ),
    "feed-quality": StreamingJob(
        messages.start_feed_quality, (TRANSACTIONS.feed,), messages.FEED_QUALITY
    ),
    "upserts": StreamingJob(
        messages.start_upserts, (TRANSACTIONS.feed,), TRANSACTIONS.name
    ),
    "band-alerts": StreamingJob(
        messages.start_band_alerts, (TRANSACTIONS.feed,), incremental.MONTH_ALERTS
    ),
    "risk-profiles": StreamingJob(
        messages.start_risk_profiles,
        (TRANSACTIONS.feed, USERS.feed),
        incremental.PROFILES,
    ),
}
