"""Intermediate results that must outlive an executor, kept under ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from finstress.cluster.folders import HadoopPath


def get_checkpoint_dir(spark: SparkSession) -> HadoopPath:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary directory if none is set."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = _create_unique_dir(
            HadoopPath(spark, f"file:{tempfile.gettempdir()}"), "finstress"
        ).path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return HadoopPath(spark, checkpoint_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, preserving partitions and their row order."""
    get_checkpoint_dir(df.sparkSession)
    # toDF assigns new expression IDs to the columns; without them Spark cannot join the result back to its source.
    return df.toDF(*df.columns).checkpoint()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    return _create_unique_dir(get_checkpoint_dir(spark), prefix).path


def _create_unique_dir(parent: HadoopPath, prefix: str) -> HadoopPath:
    directory = parent / f"{prefix}-{uuid.uuid4().hex}"
    directory.make_temporary()
    return directory


class ScratchSpace:
    """Temporary tables for one job or micro-batch, deleted on exit when used as a context manager.

    Unlike a checkpoint, a written table has a known size, so Spark broadcasts it only when it is small.
    Tables are compressed with ``codec``, which defaults to the session's setting.
    """

    def __init__(self, spark: SparkSession, prefix: str, codec: str | None = None):
        self._options = {"compression": codec} if codec else {}
        self._folder = HadoopPath(spark, create_scratch_dir(spark, prefix))
        self._kept: list[tuple[DataFrame, HadoopPath]] = []
        self._catalogued: list[str] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for table_name in self._catalogued:
            self._folder.spark.sql(f"DROP TABLE {table_name}")
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back."""
        table_dir = self._folder / uuid.uuid4().hex
        df.write.options(**self._options).parquet(table_dir.path)
        materialized_df = self._folder.spark.read.schema(df.schema).parquet(
            table_dir.path
        )
        self._kept.append((materialized_df, table_dir))
        return materialized_df

    def discard(self, materialized_df: DataFrame) -> None:
        """Delete the files backing a DataFrame returned by ``keep``. It must no longer be in use."""
        next(
            table_dir for df, table_dir in self._kept if df is materialized_df
        ).remove()

    def keep_bucketed(self, df: DataFrame, num_buckets: int, *keys: str) -> DataFrame:
        """Materialize a DataFrame bucketed by ``keys``, so joins on those keys do not reshuffle this side."""
        table_name = f"finstress_{uuid.uuid4().hex}"
        writer = (
            df.repartition(num_buckets, *keys)
            .write.options(**self._options)
            .bucketBy(num_buckets, *keys)
        )
        writer.saveAsTable(
            table_name, "parquet", path=(self._folder / table_name).qualified()
        )
        self._catalogued.append(table_name)
        return self._folder.spark.table(table_name)
