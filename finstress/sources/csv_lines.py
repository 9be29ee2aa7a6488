"""Strict parsing of incoming CSV lines.

Spark's CSV reader repairs stray quotes and trims numbers, and does not report why it rejected a line. Rejected
lines are returned to suppliers with a reason, so the grammar is validated here with built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract_all, split, when
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from finstress.cluster.ranking import add_row_numbers
from finstress.cluster.skew import join_lookup
from finstress.functions.formulas import with_columns, named, project

# A field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive quantifiers never
# backtrack, so very long fields match in linear time without overflowing the stack.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'

# Accepted format for each type. Values must also cast, which rejects dates like 30 February and integer overflow.
_VALUE_PATTERNS = {
    DateType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    DoubleType(): r"-?[0-9]++(?:\.[0-9]++)?",
    IntegerType(): r"-?[0-9]++",
    BooleanType(): r"(?i:true|false)",
}


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of CSV files as raw lines, numbered by file path and then position in the file."""
    lines = project(
        spark.read.text(path),
        file_name="_metadata.file_name",
        line_text="value",
        _path="_metadata.file_path",
        _split="_metadata.file_block_start",
        _row="monotonically_increasing_id()",
    )
    return add_row_numbers(lines, ["_path", "_split", "_row"], "line_id").select(
        "line_id", "file_name", "line_text"
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each data line into a typed ``record``, with a ``reason`` if it fails row-level validation.

    Headers and empty lines are skipped. The first matching reason is reported: ``malformed``, ``bad_value``
    or ``missing_key``. The key is the schema's first column.
    """
    data_lines = lines.filter(~col("line_text").isin("", ",".join(schema.names)))
    df = data_lines.withColumn("_fields", _split_fields(col("line_text")))
    df = with_columns(
        df,
        **{
            field.name: _unquote_field(f"get(_fields, {index})")
            for index, field in enumerate(schema)
        },
    )
    cast_exprs = ", ".join(f"{_cast_field(field)} AS {field.name}" for field in schema)
    has_bad_value = " OR ".join(
        _is_invalid_field(field)
        for field in schema
        if field.dataType in _VALUE_PATTERNS
    )
    reason = f"""CASE WHEN array_size(_fields) IS DISTINCT FROM {len(schema)} THEN 'malformed'
                      WHEN {has_bad_value} THEN 'bad_value'
                      WHEN {schema.names[0]} IS NULL THEN 'missing_key' END"""
    return project(df, *lines.columns, reason=reason, record=f"struct({cast_exprs})")


def enforce_unique_key(parsed: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Deduplicate parsed lines by key and split them into typed records and rejected lines.

    The first valid line for each key is kept. Later ones are rejected as ``duplicate_key`` and reference that
    line in ``kept_line_id``. Duplicate keys are found by aggregation and only those are joined back, so a hot key
    does not overload a single task.
    """
    valid_lines = parsed.filter("reason IS NULL").withColumn(key, col("record")[key])
    duplicate_keys = (
        valid_lines.groupBy(key)
        .agg(*named(kept_line_id="min(line_id)", _claims="count(*)"))
        .filter("_claims > 1")
    )
    joined = join_lookup(valid_lines, duplicate_keys, [key], "left", row_id="line_id")
    records = joined.filter("kept_line_id IS NULL OR line_id = kept_line_id").select(
        "record.*"
    )
    duplicates = with_columns(
        joined.filter("line_id > kept_line_id"), reason="'duplicate_key'"
    )
    rejects = parsed.filter("reason IS NOT NULL").unionByName(
        duplicates, allowMissingColumns=True
    )
    return records, rejects.select(
        "line_id", "file_name", "reason", "kept_line_id", "line_text"
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is invalid."""
    has_valid_quoting = line.rlike(rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z")
    quoted_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"))
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def _unquote_field(field: str) -> str:
    unescaped = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN startswith({field}, '"') THEN {unescaped} ELSE {field} END"""


def _cast_field(field: StructField) -> str:
    return f"try_cast({field.name} AS {field.dataType.simpleString()})"


def _is_invalid_field(field: StructField) -> str:
    is_valid = rf"{field.name} RLIKE r'\A{_VALUE_PATTERNS[field.dataType]}\z' AND {_cast_field(field)} IS NOT NULL"
    return f"({field.name} IS NOT NULL AND NOT ({is_valid}))"
