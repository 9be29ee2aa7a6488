"""JSON and CSV exports for downstream systems. Each writer overwrites the previous export and reads the result back."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Standard CSV: inner quotes are doubled rather than backslash-escaped, and surrounding whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_json(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``<folder>/<name>`` as JSON Lines with explicit nulls and ISO dates, preserving row order across files."""
    path = f"{folder}/{name}"
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.json(
        path, schema=df.schema, mode="FAILFAST", encoding="UTF-8"
    )


def export_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``<folder>/<name>`` as CSV with a header in every file. Nulls and empty strings become empty fields."""
    path = f"{folder}/{name}"
    df.write.csv(path, mode="overwrite", emptyValue="", **_CSV_DIALECT)
    return df.sparkSession.read.csv(
        path, schema=df.schema, mode="FAILFAST", multiLine=True, **_CSV_DIALECT
    )
