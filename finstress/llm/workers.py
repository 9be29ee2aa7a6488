"""Helpers for running this package's Arrow UDFs on executors in size-bounded batches of text."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from finstress.cluster.folders import HadoopPath
from finstress.cluster.scratch import create_scratch_dir
from finstress.llm.ragged import lengths_to_offsets

# Vectorised steps need tens of bytes of working memory per byte of text.
SLICE_BYTES = 1 << 20

# By default a batch can hold 10,000 full texts, and the JVM and the Python worker each keep several copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20

_initialized_contexts = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless it is already configured, and make this package importable on workers."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    if sc in _initialized_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    # If the package was imported from an archive, it was already distributed when the job was submitted.
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_path = (
            HadoopPath(spark, create_scratch_dir(spark, "library"))
            / f"{package_dir.name}-modules.zip"
        )
        archive_path.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(archive_path.qualified())
    _initialized_contexts.add(sc)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # Use the same system allocator as NumPy and Python so that Arrow does not retain a separate pool.
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices with about ``slice_bytes`` of text each. A text is never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // slice_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def map_texts(
    spark: SparkSession,
    text: Column,
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF that returns one value per text. Nulls are treated as empty strings."""
    prepare_workers(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                batch_fn(texts[row_slice])
                for row_slice in text_slices(texts, slice_bytes)
            ]
        )
        release_memory()
        return results

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every filter or field that references it.
    return arrow_udf(apply_in_slices, result_type).asNondeterministic()(
        coalesce(text.cast("string"), lit(""))
    )
