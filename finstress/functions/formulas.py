"""Helpers for using SQL expression strings with the DataFrame API.

Joins, grouping and ordering use the DataFrame API. Arithmetic uses SQL strings, so a long expression takes one
JVM call instead of one per operator, and the same string can serve as a SQL function body.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(**exprs: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select`` and ``agg``."""
    return [F.expr(expr) for expr in _alias_exprs(exprs)]


def project(df: DataFrame, /, *columns: str, **exprs: str) -> DataFrame:
    """Select the listed columns, followed by one derived column per keyword argument."""
    return df.selectExpr(*(f"`{name}`" for name in columns), *_alias_exprs(exprs))


def with_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def is_in(column: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate from library constants. Values are not escaped, so do not pass external input."""
    literals = ", ".join(f"'{value}'" for value in values)
    return f"{column} IN ({literals})"


def month_diff(start: str, end: str) -> str:
    """Return the number of calendar months between two first-of-month dates."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def _alias_exprs(exprs: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS `{name}`" for name, expr in exprs.items()]
