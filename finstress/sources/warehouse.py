"""A folder of versioned Parquet tables with atomic multi-table commits.

Overwriting Parquet in place makes a table unavailable while a job runs, and loses it if the job fails. Instead, every
write goes to a new directory, and a job commits by publishing a small manifest that lists its tables' directories.
Readers see all of a job's tables or none, a failed job changes nothing, and published versions are immutable.
Only one job may write to a warehouse at a time.

A table that is updated by key is hash-partitioned on that key, so an update reads and writes only the affected
partitions. A full write also stores it as a Spark bucketed table, so a large update shuffles only the incoming rows.
If updates affect only a small fraction of a table, it can be stored as an immutable base plus a delta.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, pmod, when
from pyspark.sql.types import StructType

from finstress.cluster.folders import HadoopPath
from finstress.cluster.sieve import split_by_bloom_filter
from finstress.cluster.skew import TASK_ROWS

# Maximum number of range partitions in a table's base.
BASE_RANGES = 32

# Compression codec for stored and intermediate tables.
CODEC = "zstd"

_BUCKET = "key_bucket"
_BATCH = "log_batch"
_SAMPLES_PER_RANGE = 64

# High estimate of the compressed row size. It only affects sampling: smaller rows yield more samples per range.
_ROW_BYTES = 128

# Below this many buckets, a table is cheap to shuffle and bucketing would limit join parallelism.
_FEW_BUCKETS = 8


class Warehouse:
    """A published snapshot loaded at construction, plus any later writes made through this instance."""

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        self.spark = spark
        self.folder = HadoopPath(spark, folder)
        self._manifests = self.folder / "manifests"
        self.version = self._manifests.last_number() if version is None else version
        manifest = (
            self._manifests.numbered(self.version).read_json() if self.version else {}
        )
        self.tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})
        # Data under a version stamp is immutable, so file listings and row counts are cached by stamp.
        self._listed: dict[str, DataFrame] = {}
        self._counted: dict[str, int] = {}

    def previous(self) -> Warehouse:
        """Return the previous snapshot, for reading only."""
        return Warehouse(self.spark, self.folder.path, max(self.version - 1, 0))

    def publish(self, **notes: Any) -> None:
        """Atomically commit all pending writes, along with metadata such as a stream's position."""
        self.notes.update(notes)
        self._manifests.numbered(self.version + 1).write_json(
            {"tables": self.tables, "notes": self.notes}
        )
        self.version += 1

    def stamp(self, name: str) -> str | None:
        """Return the table's version stamp, which changes on every write, or None if the table does not exist."""
        return self.tables.get(name, {}).get("stamp")

    def table(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered by a semi join on all columns of ``only``."""
        if name not in self.tables:
            raise LookupError(f"{self.folder.path} has no table {name}")
        entry = self.tables[name]
        rows = self.beyond_base(name, only)
        if "base" not in entry:
            return rows
        base = entry["base"]
        delta_keys = _filter_keys_in_bounds(base, rows.select(base["key"]))
        if only is not None:
            only = _filter_keys_in_bounds(base, only)
            candidates, _ = split_by_bloom_filter(
                self._read(base, _find_ranges_for_keys(base, only)), only
            )
            return _null_safe_filter_join(
                _null_safe_filter_join(candidates, only, "left_semi"),
                delta_keys,
                "left_anti",
            ).unionByName(rows)
        base_rows = self._read(base, base["parts"])
        if "size" in base:
            # Each task shuffles its own partial aggregates per key, so coalesce small range partitions.
            base_rows = base_rows.coalesce(1 + base["size"] // TASK_ROWS)
        if not entry["parts"]:
            return base_rows
        candidates, unchanged = split_by_bloom_filter(base_rows, delta_keys)
        return unchanged.unionByName(
            _null_safe_filter_join(candidates, delta_keys, "left_anti")
        ).unionByName(rows)

    def beyond_base(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table like ``table``, but return only the delta if it has a base."""
        entry = self.tables[name]
        if only is not None and entry["parts"]:
            partitions, has_null, _ = _find_partitions_for_keys(entry, only)
            return self._matching(entry, only, partitions, has_null, "left_semi")
        return (
            self._read_buckets(entry)
            if entry.get("is_bucketed")
            else self._read(entry, entry["parts"])
        )

    def alongside(self, name: str, rows: DataFrame) -> DataFrame:
        """Co-partition ``rows`` with a bucketed table, so that grouping their union does not shuffle the table."""
        entry = self.tables[name]
        return (
            rows.repartition(entry["buckets"], entry["hashed"])
            if entry.get("is_bucketed")
            else rows
        )

    def buckets_after(self, name: str, key: str, new_rows: int) -> int:
        """Return a table's bucket count after a full rewrite. Rows partitioned to match merge without a shuffle."""
        if name not in self.tables:
            return _choose_bucket_count(new_rows)
        entry = self.tables[name]
        if entry["stamp"] not in self._counted:
            self._counted[entry["stamp"]] = self.beyond_base(name).count()
        target_buckets = _choose_bucket_count(self._counted[entry["stamp"]] + new_rows)
        return (
            target_buckets
            if entry.get("hashed") != key or target_buckets >= 2 * entry["buckets"]
            else entry["buckets"]
        )

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name in self.tables:
            self.table(name).createOrReplaceTempView(name)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self._write(name, rows, {})
        return self.table(name)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append a batch to a log table. An unpublished batch is invisible to readers and overwritten by the next."""
        batch_count = self.tables.get(name, {}).get("length", 0)
        log_dir = f"{name}/log"
        batch_dir = f"{log_dir}/{_BATCH}={batch_count}"
        rows.write.parquet((self.folder / batch_dir).path, mode="overwrite")
        self.tables[name] = dict(
            schema=rows.schema.jsonValue(),
            stamp=batch_dir,
            parts={"all": log_dir},
            length=batch_count + 1,
        )

    def replace_by_key(
        self, name: str, rows: DataFrame, key: str, expected_rows: int
    ) -> DataFrame:
        """Overwrite a table, hash-partitioned for updates on a key with few rows per value, and read it back.

        Partition count and partition size both grow with the square root of the row count.
        """
        self._write(
            name, rows, {}, hashed=key, buckets=_choose_bucket_count(expected_rows)
        )
        return self.table(name)

    def replace_as_base(self, name: str, rows: DataFrame, key: str) -> None:
        """Overwrite a table as an immutable base, range-partitioned on a string or integer key without a shuffle.

        Updates can upsert keys but not delete them: their rows go to a delta that overrides the base on read.
        """
        row_count, *key_range, sample = rows.agg(
            F.count("*"), F.min(key), F.max(key), _sample_keys(rows, key)
        ).first()
        range_count = min(_choose_bucket_count(row_count), BASE_RANGES)
        bounds = (
            [sample[len(sample) * i // range_count] for i in range(1, range_count)]
            if sample
            else []
        )

        directory = self._new_directory(name)
        schema = rows.schema.jsonValue()
        partitioned = rows.withColumn(_BUCKET, _range_index(key, bounds))
        partitioned.write.parquet(
            (self.folder / directory).path, partitionBy=_BUCKET, compression=CODEC
        )
        base = dict(
            key=key,
            bounds=bounds,
            span=key_range,
            size=row_count,
            schema=schema,
            parts=self._partitions(directory),
        )
        self.tables[name] = dict(
            hashed=key, buckets=1, schema=schema, stamp=directory, parts={}, base=base
        )

    def update(
        self,
        name: str,
        key: Sequence[str],
        rows: DataFrame,
        scope: DataFrame | None = None,
    ) -> None:
        """Upsert rows by key. The first key column partitions the table; ``rows`` is evaluated more than once.

        ``scope`` is an optional superset of the keys in ``rows``. Keys in ``scope`` with no new rows are deleted.
        """
        if name not in self.tables:
            self.replace_by_key(name, rows, key[0], rows.count())
            return
        entry = self.tables[name]
        keys = (rows if scope is None else scope).select(*key)
        if "base" in entry and (
            scope is not None or list(key) != [entry["base"]["key"]]
        ):
            raise ValueError(
                f"{name} has a base, so its rows can only be added or replaced by {entry['base']['key']}"
            )
        affected_partitions, has_null, key_count = _find_partitions_for_keys(
            entry, keys
        )
        if not affected_partitions:
            return
        unchanged_partitions = {
            partition: path
            for partition, path in entry["parts"].items()
            if partition not in affected_partitions
        }
        layout = {"hashed": entry.get("hashed"), "buckets": entry.get("buckets")}
        if not unchanged_partitions:
            # Every partition is rewritten anyway, so the bucket count can grow with the table, at the cost of a shuffle.
            previous_layout = layout
            layout = {
                "hashed": key[0],
                "buckets": self.buckets_after(name, key[0], key_count),
            }
            if layout == previous_layout:
                rows = self.alongside(name, rows)
        if scope is None:
            existing = (
                self._read(entry, affected_partitions)
                if unchanged_partitions
                else self.beyond_base(name)
            )
            merged = _upsert_by_bucket(existing, rows, key, **layout)
        else:
            merged = self._matching(
                entry, keys, affected_partitions, has_null, "left_anti"
            ).unionByName(rows)
        self._write(name, merged, unchanged_partitions, **layout)
        if "base" in entry:
            self.tables[name]["base"] = entry["base"]

    def revise(
        self, name: str, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite the rows matching ``keys`` with ``transform``, and read back at least those rows.

        If the keys cover every bucket, the whole table is transformed to avoid scanning it twice. ``transform`` may
        therefore also receive rows for other keys, and must return them unchanged.
        """
        entry = self.tables[name]
        affected_partitions, _, key_count = _find_partitions_for_keys(entry, keys)
        if "base" in entry or not _covers_all_buckets(entry, affected_partitions):
            self.update(name, keys.columns, transform(self.table(name, keys)), keys)
            return self.table(name, keys)
        layout = {
            "hashed": entry["hashed"],
            "buckets": self.buckets_after(name, entry["hashed"], key_count),
        }
        self._write(name, transform(self._read_for_union(entry)), {}, **layout)
        return self._read_for_union(self.tables[name])

    def expired(self, keep_versions: int) -> list[str]:
        """List directories not referenced by the latest ``keep_versions`` versions. The storage owner deletes them."""
        if keep_versions < 1:
            raise ValueError("the newest version must be kept")
        retained_versions = range(
            max(self.version - keep_versions, 0) + 1, self.version + 1
        )
        entries = [
            entry
            for version in retained_versions
            for entry in Warehouse(
                self.spark, self.folder.path, version
            ).tables.values()
        ]
        entries += [entry["base"] for entry in entries if "base" in entry]
        referenced_paths = {
            path for entry in entries for path in entry["parts"].values()
        }
        expired_paths = []
        for table in self.folder.children():
            for version_dir in (self.folder / table).children("v[0-9]*-*"):
                # Skip writes for later versions, since their job may still be running.
                if int(version_dir[1:].partition("-")[0]) <= self.version:
                    paths = self._partitions(f"{table}/{version_dir}").values() or [
                        f"{table}/{version_dir}"
                    ]
                    expired_paths += [
                        (self.folder / path).path
                        for path in paths
                        if path not in referenced_paths
                    ]
        return expired_paths

    def _new_directory(self, name: str) -> str:
        return f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def _write(
        self,
        name: str,
        rows: DataFrame,
        unchanged_partitions: dict[str, str],
        **layout: Any,
    ) -> None:
        directory = self._new_directory(name)
        location = self.folder / directory
        if layout:
            key, buckets = layout["hashed"], layout["buckets"]
            partitioned = rows.repartition(buckets, key).withColumn(
                _BUCKET, _bucket_id(key, buckets)
            )
            writer = partitioned.write.partitionBy(_BUCKET).option("compression", CODEC)
            layout["is_bucketed"] = not unchanged_partitions and buckets >= _FEW_BUCKETS
            if layout["is_bucketed"]:
                # Spark supports bucketing only through its catalog. Dropping the external table keeps the files.
                temp_table = _generate_catalog_name()
                writer.bucketBy(buckets, key).saveAsTable(
                    temp_table, "parquet", path=location.qualified()
                )
                rows.sparkSession.sql(f"DROP TABLE {temp_table}")
            else:
                writer.parquet(location.path)
            partitions = self._partitions(directory)
        else:
            rows.write.parquet(location.path, compression=CODEC)
            partitions = {"all": directory}
        self.tables[name] = dict(
            layout,
            schema=rows.schema.jsonValue(),
            stamp=directory,
            parts=unchanged_partitions | partitions,
        )

    def _partitions(self, directory: str) -> dict[str, str]:
        names = (self.folder / directory).children(f"{_BUCKET}=*")
        return {name.partition("=")[2]: f"{directory}/{name}" for name in names}

    def _matching(
        self,
        entry: dict,
        keys: DataFrame,
        partitions: set[str],
        has_null: bool,
        how: str,
    ) -> DataFrame:
        """Semi or anti join partitions with ``keys``, using a bucketed join where possible if they cover the table."""
        if (
            not _covers_all_buckets(entry, partitions)
            or has_null
            or keys.columns != [entry["hashed"]]
        ):
            return _null_safe_filter_join(self._read(entry, partitions), keys, how)
        key = entry["hashed"]
        rows = self._read_buckets(entry)
        join_keys = (
            keys.toDF("_listed")
            .repartition(entry["buckets"], "_listed")
            .distinct()
            .hint("merge")
        )
        if how == "left_anti":
            return rows.join(join_keys, col(key) == col("_listed"), how)
        # Take the key from the right side because Spark loses bucket partitioning in a union after a semi join.
        return (
            rows.join(join_keys, col(key) == col("_listed"))
            .withColumn(key, col("_listed"))
            .drop("_listed")
        )

    def _read(self, entry: dict, partitions: Collection[str]) -> DataFrame:
        paths = [
            (self.folder / path).path
            for partition, path in entry["parts"].items()
            if partition in partitions
        ]
        rows = self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            *paths
        )
        if not paths:
            # An always-false filter marks the relation as empty, so the optimizer can eliminate joins with it.
            return rows.filter("false")
        return (
            rows.filter(col(_BATCH) < entry["length"]).drop(_BATCH)
            if "length" in entry
            else rows
        )

    def _read_for_union(self, entry: dict) -> DataFrame:
        """Read a bucketed table, temporarily renaming its key so a union preserves partitioning. Adds no shuffle."""
        renamed = self._read_buckets(entry).withColumnRenamed(
            entry["hashed"], "_hashed"
        )
        return renamed.repartition(entry["buckets"], "_hashed").withColumnRenamed(
            "_hashed", entry["hashed"]
        )

    def _read_buckets(self, entry: dict) -> DataFrame:
        if entry["stamp"] not in self._listed:
            self._listed[entry["stamp"]] = self._list_buckets(entry)
        return self._listed[entry["stamp"]]

    def _list_buckets(self, entry: dict) -> DataFrame:
        temp_table = _generate_catalog_name()
        columns_ddl = StructType.fromJson(entry["schema"]).toNullable().toDDL()
        location = (
            (self.folder / entry["stamp"])
            .qualified()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {temp_table} ({columns_ddl}) USING parquet OPTIONS (recursiveFileLookup 'true') "
            f"CLUSTERED BY ({entry['hashed']}) INTO {entry['buckets']} BUCKETS LOCATION '{location}'"
        )
        try:
            return self.spark.table(temp_table).select("*")
        finally:
            self.spark.sql(f"DROP TABLE {temp_table}")


def _generate_catalog_name() -> str:
    return f"finstress_{uuid.uuid4().hex}"


def _choose_bucket_count(rows: int) -> int:
    return 1 + math.isqrt(rows) // 16


def _bucket_id(key: str, buckets: int) -> Column:
    """Return the bucket ID that Spark's hash partitioning assigns to a key."""
    return pmod(F.hash(key), lit(buckets))


def _range_index(key: str, bounds: Sequence[str | int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted bounds less than or equal to the key."""
    if not bounds:
        return lit(offset)
    middle = len(bounds) // 2
    upper_index = _range_index(key, bounds[middle + 1 :], offset + middle + 1)
    return when(col(key) >= bounds[middle], upper_index).otherwise(
        _range_index(key, bounds[:middle], offset)
    )


def _sample_keys(rows: DataFrame, key: str) -> Column:
    """Aggregate a sorted key sample for range bounds. The sampling rate uses estimated bytes to avoid a count."""
    size_in_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sample_modulus = 1 + size_in_bytes // (
        BASE_RANGES * _SAMPLES_PER_RANGE * _ROW_BYTES
    )
    return expr(
        f"sort_array(collect_set({key}) FILTER (WHERE xxhash64({key}) % {sample_modulus} = 0))"
    )


def _find_partitions_for_keys(
    entry: dict, keys: DataFrame
) -> tuple[set[str], bool, int]:
    """Return the partitions these keys map to, whether the partition key may be null, and the key count."""
    if entry.get("hashed") not in keys.columns:
        return {"all", *entry["parts"]}, True, keys.count()
    bucket_counts = (
        keys.groupBy(
            _bucket_id(entry["hashed"], entry["buckets"]), isnull(entry["hashed"])
        )
        .count()
        .collect()
    )
    partitions = {str(bucket) for bucket, _, _ in bucket_counts}
    return (
        partitions,
        any(is_null for _, is_null, _ in bucket_counts),
        sum(count for _, _, count in bucket_counts),
    )


def _covers_all_buckets(entry: dict, partitions: set[str]) -> bool:
    """Return whether the table is bucketed and ``partitions`` covers all of it."""
    return entry.get("is_bucketed", False) and partitions.issuperset(entry["parts"])


def _filter_keys_in_bounds(base: dict, keys: DataFrame) -> DataFrame:
    """Drop non-null keys outside the base's min/max key range, since they cannot match."""
    if base["key"] not in keys.columns or "span" not in base:
        return keys
    return keys.filter(isnull(base["key"]) | col(base["key"]).between(*base["span"]))


def _find_ranges_for_keys(base: dict, keys: DataFrame) -> set[str]:
    """Return the base's range partitions that may contain these keys."""
    if base["key"] not in keys.columns or not base["bounds"]:
        return set(base["parts"])
    return {
        str(partition)
        for (partition,) in keys.select(_range_index(base["key"], base["bounds"]))
        .distinct()
        .collect()
    }


def _null_safe_filter_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``keys``."""
    join_condition = " AND ".join(f"{name} <=> _listed_{name}" for name in keys.columns)
    return rows.join(
        keys.toDF(*(f"_listed_{name}" for name in keys.columns)),
        expr(join_condition),
        how,
    )


def _upsert_by_bucket(
    existing: DataFrame, rows: DataFrame, key: Sequence[str], hashed: str, buckets: int
) -> DataFrame:
    """Upsert ``rows`` into ``existing`` per bucket with a union and a window. Unlike a join, this needs no key list."""
    # Spark preserves bucket partitioning through a union only if the bucket column is renamed.
    old, new = (
        df.withColumnRenamed(hashed, "_hashed").repartition(buckets, "_hashed")
        for df in (existing, rows)
    )
    combined = old.withColumn("_is_new", lit(False)).unionByName(
        new.withColumn("_is_new", lit(True))
    )
    partitioned = combined.repartition(buckets, "_hashed").withColumnRenamed(
        "_hashed", hashed
    )
    flagged = partitioned.withColumn(
        "_has_new", F.max("_is_new").over(Window.partitionBy(*key))
    )
    return flagged.filter("_is_new OR NOT _has_new").drop("_is_new", "_has_new")
