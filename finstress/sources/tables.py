"""Source folder I/O. Each table is one Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from finstress.sources.schemas import SOURCE_SCHEMAS
from finstress.sources.warehouse import Warehouse

HISTORY_TABLES = ("raw_transactions", "raw_users")


def source_path(source: str, table: str) -> str:
    """Return the path of a table in a source folder."""
    return f"{source.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(source_path(source, table))


def read_history(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Read transactions and users from a source folder, or from a warehouse with their feeds already merged in."""
    warehouse = Warehouse(spark, source)
    if warehouse.tables.keys().isdisjoint(HISTORY_TABLES):
        return tuple(read_source(spark, source, name) for name in HISTORY_TABLES)
    return tuple(
        warehouse.table(name).select(*SOURCE_SCHEMAS[name].names)
        for name in HISTORY_TABLES
    )


def write_source(rows: DataFrame, source: str, table: str) -> DataFrame:
    """Overwrite a source table and read it back."""
    path = source_path(source, table)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fingerprint(spark: SparkSession, source: str, *tables: str) -> str:
    """Return a metadata-only fingerprint that changes when a file in these tables is added, removed or rewritten."""
    stamps = list(map(Warehouse(spark, source).stamp, tables))
    if all(stamps):
        return " ".join(stamps)
    files = spark.read.load(
        [source_path(source, table) for table in tables],
        "binaryFile",
        recursiveFileLookup=True,
    )
    count, digest = files.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{count}-{digest}"


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``dataset`` and ``row_count`` for each table, computed in a single query."""
    counts = (
        df.selectExpr(f"'{name}' AS dataset", "count(*) AS row_count")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def create_report_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from a job's report rows. Using Arrow avoids starting Python workers."""
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
