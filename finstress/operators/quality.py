"""Data-quality checks. Each returns rows with ``observed`` and ``passed`` instead of raising on failure."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from finstress import rules
from finstress.functions.formulas import named, is_in


class QualityError(Exception):
    """One or more checks failed; the message lists all of them."""


@dataclass(frozen=True)
class Minimums:
    """Minimum counts expected in a complete data load."""

    transactions: int = 1000
    users: int = 100
    cohorts: int = len(rules.COHORTS)


@dataclass(frozen=True)
class Expectations:
    """A table's primary key and the accepted values for one of its columns. Null is also accepted in that column."""

    key: str
    column: str
    accepted: Sequence[str]


_TRANSACTION_EXPECTATIONS = Expectations(
    "transaction_id", "transaction_type", rules.TRANSACTION_TYPES
)
_USER_EXPECTATIONS = Expectations("user_id", "cohort", rules.COHORTS)


def check_min_rows(table: DataFrame, table_name: str, minimum: int) -> DataFrame:
    """Check that a table has at least ``minimum`` rows."""
    return _evaluate_checks(
        table.agg(*named(min_rows="count(*)")), table_name, f"observed >= {minimum}"
    )


def check_table(
    table: DataFrame,
    table_name: str,
    expectations: Expectations,
    per: Sequence[str] = (),
) -> DataFrame:
    """Apply the ``unique``, ``not_null`` and ``accepted_values`` checks to a table, optionally grouped by ``per``.

    They count duplicate keys, rows with a null key, and distinct invalid values, respectively.
    """
    key_violations = (
        table.groupBy(*per, expectations.key)
        .agg(*named(copies="count(*)"))
        .groupBy(*per)
        .agg(
            *named(
                unique=f"count_if({expectations.key} IS NOT NULL AND copies > 1)",
                not_null=f"coalesce(sum(if({expectations.key} IS NULL, copies, 0)), 0)",
            )
        )
    )
    value_violations = (
        table.select(*per, expectations.column)
        .distinct()
        .groupBy(*per)
        .agg(
            *named(
                accepted_values=f"count_if(NOT {is_in(expectations.column, expectations.accepted)})"
            )
        )
    )
    results = _evaluate_checks(
        key_violations, table_name, "observed = 0", per
    ).unionByName(_evaluate_checks(value_violations, table_name, "observed = 0", per))
    checked_column = named(
        column_name=f"if(check_name = 'accepted_values', '{expectations.column}', '{expectations.key}')"
    )
    return results.select(
        *per, "check_name", "table_name", *checked_column, "observed", "passed"
    )


def source_volume_gate(
    transactions: DataFrame, users: DataFrame, minimums: Minimums = Minimums()
) -> DataFrame:
    """Check that both source tables meet their minimum row counts."""
    return check_min_rows(
        transactions, "raw_transactions", minimums.transactions
    ).unionByName(check_min_rows(users, "raw_users", minimums.users))


def output_quality_checks(
    profiles: DataFrame, health: DataFrame, minimums: Minimums = Minimums()
) -> DataFrame:
    """Check that every current score is non-null and within [0, 1], and that enough cohorts are covered."""
    violations = profiles.agg(
        *named(
            score_present="count_if(current_stress_score IS NULL)",
            score_range="count_if(current_stress_score < 0 OR current_stress_score > 1)",
        )
    )
    coverage = health.agg(*named(cohort_coverage="count(DISTINCT cohort)"))
    return _evaluate_checks(
        violations, "user_risk_profile", "observed = 0"
    ).unionByName(
        _evaluate_checks(coverage, "cohort_health", f"observed >= {minimums.cohorts}")
    )


def source_tests(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Check that keys are unique and non-null, and that transaction types and cohorts have accepted values."""
    return check_table(
        transactions, "raw_transactions", _TRANSACTION_EXPECTATIONS
    ).unionByName(check_table(users, "raw_users", _USER_EXPECTATIONS))


def feed_tests(transaction_feed: DataFrame, user_feed: DataFrame) -> DataFrame:
    """Apply the source tests to each posting date's messages, after deduplicating redelivered messages."""

    def check_feed(
        feed: DataFrame, table_name: str, expectations: Expectations
    ) -> DataFrame:
        messages = feed.select(
            "message_id",
            expectations.key,
            expectations.column,
            *named(posted_date="date(posted_at)"),
        )
        return check_table(
            messages.distinct(), table_name, expectations, per=["posted_date"]
        )

    results = check_feed(
        transaction_feed, "transaction_feed", _TRANSACTION_EXPECTATIONS
    ).unionByName(check_feed(user_feed, "user_feed", _USER_EXPECTATIONS))
    return results.select(
        "table_name", "posted_date", "check_name", "column_name", "observed", "passed"
    )


def quality_report(*checks: DataFrame) -> DataFrame:
    """Union the results of several checks into one DataFrame."""
    return reduce(
        DataFrame.unionByName,
        (c.select("check_name", "table_name", "observed", "passed") for c in checks),
    )


def require_passed(*checks: DataFrame) -> None:
    """Run the checks and, if any fail, raise one ``QualityError`` listing each failure with its table and count."""
    failed = quality_report(*checks).filter("NOT passed").collect()
    if failed:
        raise QualityError(
            "; ".join(
                f"{row.check_name} on {row.table_name}: found {row.observed}"
                for row in failed
            )
        )


def _evaluate_checks(
    metrics: DataFrame, table_name: str, pass_condition: str, per: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``metrics`` into one result row per metric column, using the column name as the check name."""
    results = metrics.unpivot(list(per), None, "check_name", "observed")
    return results.select(
        *per,
        "check_name",
        lit(table_name).alias("table_name"),
        "observed",
        *named(passed=pass_condition),
    )
