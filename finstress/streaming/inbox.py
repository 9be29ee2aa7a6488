"""Stream Parquet files from an inbox folder, and replay stored tables through it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, least, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from finstress.cluster.folders import HadoopPath
from finstress.cluster.scratch import create_scratch_dir
from finstress.sources.schemas import SOURCE_SCHEMAS
from finstress.sources.tables import read_source

# Maximum input size per micro-batch when processing a backlog.
BATCH_BYTES = 64 * 1024**3

# By default Spark skips files more than a week older than the newest one, which could drop delayed deliveries.
_MAX_FILE_AGE = "36500000d"


def read_inbox(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream the files that arrive under ``<inbox>/<table>`` using the table's declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    reader = reader.options(maxBytesPerTrigger=BATCH_BYTES, maxFileAge=_MAX_FILE_AGE)
    return reader.parquet(f"{inbox}/{table}", recursiveFileLookup=True)


def replay(
    spark: SparkSession,
    source: str,
    tables: Sequence[str],
    start_query: Callable[[str], StreamingQuery],
    delivery_count: int = 3,
) -> None:
    """Run a streaming job over stored tables to backfill its state or validate it against the batch result.

    Every row is delivered once, unchanged. ``start_query`` takes the inbox path and must start a query that stops
    once it has caught up. It is called after each delivery, so the job resumes from its checkpoint each time.
    """
    scratch_dir = HadoopPath(spark, create_scratch_dir(spark, "replay"))
    staging_dir = scratch_dir / "waiting"
    inbox = scratch_dir / "inbox"
    for delivery in range(delivery_count):
        for table in tables:
            # A single write partitioned by delivery would make every task sort its rows; a filter needs no buffering.
            df = read_source(spark, source, table)
            delivery_dir = staging_dir / table / str(delivery)
            df.filter(
                _assign_delivery_index(df, delivery_count) == delivery
            ).write.parquet(delivery_dir.path)
            delivery_dir.move_to(inbox / table / str(delivery))
        start_query(inbox.path).awaitTermination()
    scratch_dir.remove()


def _assign_delivery_index(df: DataFrame, delivery_count: int) -> Column:
    """Assign feed messages to deliveries in arrival order. Historical rows have no such order, so hash their key."""
    if "message_id" not in df.columns:
        return pmod(xxhash64(df.columns[0]), lit(delivery_count))
    id_range = df.agg(
        expr(
            "struct(double(min(message_id)) AS first, double(max(message_id)) AS last)"
        )
    ).scalar()
    progress = (col("message_id") - id_range["first"]) / (
        id_range["last"] - id_range["first"] + 1
    )
    return least(floor(progress * delivery_count), lit(delivery_count - 1))
