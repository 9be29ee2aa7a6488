"""Exactly-once sink for all streaming jobs: each micro-batch publishes one warehouse snapshot."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from finstress.cluster.scratch import ScratchSpace
from finstress.sources.warehouse import CODEC, Warehouse

BatchWriter = Callable[[Warehouse, DataFrame, ScratchSpace], object]

# Without a watermark, state grows with the dataset, so it must be stored off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class WarehouseSink:
    """A job's output folder and trigger. ``every`` is an interval such as "1 minute", or None for ``availableNow``."""

    folder: str
    every: str | None = None

    def start(
        self, stream: DataFrame, write_batch: BatchWriter, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start or resume the stream, checkpointing to the warehouse folder.

        The batch ID is published with the tables. Spark replays the last batch after a failure, and the
        ID is used to skip it if it was already committed.
        """
        spark = stream.sparkSession

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            warehouse = Warehouse(spark, self.folder)
            if batch_id <= warehouse.notes.get("batch", -1):
                # Stateful operators commit their state only if the batch is fully consumed.
                batch.write.save(format="noop", mode="append")
                return
            with ScratchSpace(spark, "batch", CODEC) as scratch:
                write_batch(warehouse, batch, scratch)
                warehouse.publish(batch=batch_id)

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        # A stream copies the session config when it starts. Apply defaults only where the caller has set no value.
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_SETTINGS[key])
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
