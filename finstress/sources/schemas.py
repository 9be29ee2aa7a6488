"""Declared schemas of the source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from finstress import rules


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in keyword argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_feed_schema(record_schema: StructType) -> StructType:
    """Build a feed message schema: one full version of a record plus ``message_id`` and ``posted_at``."""
    return StructType(
        [
            StructField("message_id", LongType()),
            *record_schema,
            StructField("posted_at", TimestampNTZType()),
        ]
    )


TRANSACTIONS = schema_of(
    transaction_id=StringType(),
    user_id=StringType(),
    transaction_date=DateType(),
    merchant_name=StringType(),
    category=StringType(),
    amount=DoubleType(),
    transaction_type=StringType(),
    is_stress_period=BooleanType(),
    channel=StringType(),
)

USERS = schema_of(
    user_id=StringType(),
    cohort=StringType(),
    state=StringType(),
    age=IntegerType(),
    avg_monthly_income=DoubleType(),
    income_stability=DoubleType(),
    stress_score_base=DoubleType(),
    high_risk_cat_prob=DoubleType(),
    created_at=DateType(),
)

CSV_LINES = schema_of(
    line_id=LongType(), file_name=StringType(), line_text=StringType()
)

SOURCE_SCHEMAS = {
    "raw_transactions": TRANSACTIONS,
    "raw_users": USERS,
    "transaction_feed": _build_feed_schema(TRANSACTIONS),
    "user_feed": _build_feed_schema(USERS),
    "transaction_csv_lines": CSV_LINES,
    "user_csv_lines": CSV_LINES,
    "stress_periods": schema_of(
        user_id=StringType(), start_date=DateType(), end_date=DateType()
    ),
    "segment_filters": schema_of(
        filter_id=LongType(),
        bands=ArrayType(StringType()),
        cohorts=ArrayType(StringType()),
        top_n=IntegerType(),
    ),
    "score_weights": schema_of(
        weight_set_id=LongType(), **dict.fromkeys(rules.COMPONENTS, IntegerType())
    ),
}
