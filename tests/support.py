"""Test helpers for writing source tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from finstress.queries.definitions import sql_definition
from finstress.sources.schemas import SOURCE_SCHEMAS

Rows = list[dict]


def day(iso_date: str | None) -> date | None:
    return date.fromisoformat(iso_date) if iso_date else None


def make_transaction(
    transaction_id,
    user_id,
    iso_date,
    category="groceries",
    amount=10.0,
    kind="debit",
    **extra_fields,
) -> dict:
    """Build a transaction row; ``iso_date`` is an ISO date string or None."""
    return {
        "transaction_id": transaction_id,
        "user_id": user_id,
        "transaction_date": day(iso_date),
        "category": category,
        "amount": amount,
        "transaction_type": kind,
        **extra_fields,
    }


def user(user_id, cohort="gig_worker", **extra_fields) -> dict:
    return {"user_id": user_id, "cohort": cohort, "state": "TX", **extra_fields}


def make_message(message_id: int, posted_at: str, record: dict) -> dict:
    return {
        "message_id": message_id,
        "posted_at": datetime.fromisoformat(posted_at),
        **record,
    }


def write_rows(path: Path, schema: StructType, rows: Iterable[Mapping]) -> None:
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist(list(rows), to_arrow_schema(schema)), path
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to a source folder and create any missing source tables as empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            write_rows(path, schema, tables.get(name, ()))
    return str(folder)


def table_rows(source: str, table: str) -> Rows:
    return pyarrow.parquet.read_table(f"{source}/{table}.parquet").to_pylist()


def get_data_file_mtimes(folder: str) -> dict[str, int]:
    """Map each data file under a folder to its modification time, for detecting rewrites."""
    return {str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def collect_rows_by_key(key: str, df: DataFrame) -> dict:
    return {row[key]: row for row in collect_rows(df)}


def run_duckdb_query(source: str, query_name: str) -> Rows:
    """Run one of the library's SQL definitions in DuckDB over a source folder."""
    with duckdb.connect() as connection:
        for table in SOURCE_SCHEMAS:
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        result = connection.sql(sql_definition(query_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | Rows, expected: DataFrame | Rows, ordered: bool = False
) -> None:
    """Assert that columns and rows match. Doubles use a tolerance far smaller than any rounding step."""
    actual, expected = (
        collect_rows(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        if actual_row != expected_row:
            mismatches = {
                name: (actual_row[name], value)
                for name, value in expected_row.items()
                if not _values_match(actual_row[name], value)
            }
            assert not mismatches, f"(got, wanted): {mismatches} in {expected_row}"


def _sort_key(row: dict) -> str:
    return repr([value for value in row.values() if not isinstance(value, float)])


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
