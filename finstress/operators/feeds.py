"""Change feed processing: resolve the latest version of each record and the stored row it replaces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from finstress.cluster.ranking import get_top_rows_per_group
from finstress.functions.formulas import with_columns, named, project

# Versions are ordered by posting time, with the message id as tiebreaker. Rows from the stored history have neither.
VERSION_COLUMNS = ("posted_at", "message_id")


def get_latest_versions(messages: DataFrame, key: str) -> DataFrame:
    """Return the latest message per key. Each task deduplicates before the shuffle, so hot keys cause no skew."""
    keyed = messages.filter(col(key).isNotNull())
    return get_top_rows_per_group(
        keyed, [key], [desc(name) for name in VERSION_COLUMNS], 1, "_place"
    ).drop("_place")


def keys_of(messages: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys in the messages."""
    return messages.select(key).dropna().distinct()


def count_messages_per_key(messages: DataFrame, key: str) -> DataFrame:
    """Return each non-null key with its message ``count``."""
    return messages.select(key).dropna().groupBy(key).count()


def compute_revisions(
    existing_rows: DataFrame,
    messages: DataFrame,
    key: str,
    num_buckets: int | None = None,
    may_be_flooded: bool = True,
) -> DataFrame:
    """Compute the net changes from the messages: rows to upsert (``is_new``) and the stored rows they replace.

    ``existing_rows`` are the stored rows matching the message keys, with their version and any columns of interest.
    Duplicates and versions older than the stored one are ignored, so applying a feed is idempotent and independent
    of batching and order. Given a table's ``num_buckets``, the result is co-partitioned with that table.
    Set ``may_be_flooded`` to false when there are no hot keys, to skip the shuffle that first deduplicates messages.
    """
    candidates = (
        get_latest_versions(messages, key)
        if may_be_flooded
        else messages.filter(col(key).isNotNull())
    )
    combined = with_columns(candidates, is_new="true").unionByName(
        with_columns(existing_rows, is_new="false"), allowMissingColumns=True
    )
    if num_buckets:
        combined = combined.repartition(num_buckets, key)
    newest_first = ", ".join(f"{name} DESC NULLS LAST" for name in VERSION_COLUMNS)
    running_window = f"OVER (PARTITION BY {key} ORDER BY {newest_first}, is_new ROWS UNBOUNDED PRECEDING)"
    is_revision = (
        f"if(is_new, row_number() {running_window} = 1, first(is_new) {running_window})"
    )
    return (
        with_columns(combined, _applies=is_revision).filter("_applies").drop("_applies")
    )


def get_added_rows(revisions: DataFrame) -> DataFrame:
    """Return the rows to upsert from the output of ``compute_revisions``."""
    return revisions.filter("is_new").drop("is_new")


def get_replaced_rows(revisions: DataFrame) -> DataFrame:
    """Return the superseded rows from the output of ``compute_revisions``."""
    return revisions.filter("NOT is_new").drop("is_new")


def apply_feed(history: DataFrame, messages: DataFrame, key: str) -> DataFrame:
    """Return ``history`` with the entire feed upserted, without persisting anything."""
    unchanged = history.join(keys_of(messages, key), key, "left_anti")
    return unchanged.unionByName(
        get_latest_versions(messages, key).select(*history.columns)
    )


def deduplicate_versions(versions: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key and posting time, keeping the version with the highest message id."""
    keyed = versions.filter(col(key).isNotNull())
    return get_top_rows_per_group(
        keyed, [key, "posted_at"], [desc("message_id")], 1, "_place"
    ).drop("_place")


def build_validity_periods(
    versions: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of the tracked columns, numbered per key, with ``valid_from`` and exclusive ``valid_to``.

    A stored row has no posting time and sorts first. To avoid sorting a hot key in a single task, versions are
    compared within each hour, and only one summary row per hour goes through a window over the whole key.
    """
    hour_keys = [key, "_hour"]
    rows = with_columns(
        versions,
        _hour="struct(date(posted_at) AS day, hour(posted_at) AS hour)",
        _values=f"struct({', '.join(tracked_columns)})",
    )
    hour_window = f"PARTITION BY {key}, _hour ORDER BY posted_at"
    key_window = f"PARTITION BY {key} ORDER BY _hour"
    rows = with_columns(rows, _before=f"lag(_values) OVER ({hour_window})")
    hourly_summary = rows.groupBy(*hour_keys).agg(
        *named(
            _first="min(struct(posted_at, _values))",
            _last="max(struct(posted_at, _values))",
            _changes="count_if(_before <> _values)",
            _first_change="min(if(_before <> _values, posted_at, NULL))",
        )
    )
    hourly_summary = with_columns(
        hourly_summary,
        _opens=f"NOT lag(_last._values) OVER ({key_window}) <=> _first._values",
    )
    hourly_summary = with_columns(
        hourly_summary,
        _changes="_changes + int(_opens)",
        _first_change="if(_opens, _first.posted_at, _first_change)",
    )
    hourly_summary = project(
        hourly_summary,
        *hour_keys,
        "_opens",
        _earlier=f"sum(_changes) OVER ({key_window}) - _changes",
        _next=f"min(_first_change) OVER ({key_window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    return project(
        rows.join(hourly_summary, hour_keys).filter(
            "coalesce(_before <> _values, _opens)"
        ),
        key,
        version_number=f"int(_earlier + row_number() OVER ({hour_window}))",
        **{name: name for name in tracked_columns},
        valid_from="posted_at",
        valid_to=f"coalesce(lead(posted_at) OVER ({hour_window}), _next)",
    )
