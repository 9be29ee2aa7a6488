"""Reference DuckDB SQL for each exact query, used by the tests to verify the Spark results."""

from __future__ import annotations

import re
from importlib.resources import files


def sql_definition(name: str) -> str:
    """Load a query as standalone SQL over the source tables, inlining each ``${other}`` reference as a subquery."""
    template = (
        files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\$\{(\w+)}", lambda match: f"(\n{sql_definition(match[1])})", template
    )
