"""Worklists of users ranked by intervention priority."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    coalesce,
    col,
    desc_nulls_last,
    explode,
    lit,
    struct,
)

from finstress import rules
from finstress.cluster.ranking import (
    add_row_numbers,
    get_top_rows,
    get_top_rows_per_group,
)
from finstress.cluster.scratch import checkpoint
from finstress.functions.formulas import named

DEFAULT_WORKLIST_SIZE = 20
EXPORT_USER_LIMIT = 500

# Maps each intervention list column to its source column in the profile.
_LIST_COLUMNS = {
    "user_id": "user_id",
    "cohort": "cohort",
    "state": "state",
    "stress": "current_stress_score",
    "band": "current_stress_band",
    "priority": "intervention_priority",
    "spend_inc": "spend_to_income_ratio",
    "payday": "total_payday_loans",
    "persistence": "stress_persistence_rate",
}


def priority_sort_order(priority_column: str = "intervention_priority") -> list[Column]:
    """Return the sort order: priority descending with nulls last, then user id to break ties."""
    return [desc_nulls_last(priority_column), asc("user_id")]


def rank_by_priority(profiles: DataFrame) -> DataFrame:
    """Return every profile with its ``priority_rank``, in rank order."""
    return add_row_numbers(profiles, priority_sort_order(), "priority_rank")


def top_risk_users(profiles: DataFrame, count: int = EXPORT_USER_LIMIT) -> DataFrame:
    """Return the top ``count`` rows of ``rank_by_priority`` without a full sort."""
    return get_top_rows(profiles, priority_sort_order(), count, "priority_rank")


def segment_filter(
    profiles: DataFrame,
    bands: Sequence[str] = rules.AT_RISK_BANDS,
    cohorts: Sequence[str | None] | None = None,
) -> DataFrame:
    """Filter profiles by band and cohort. ``cohorts=None`` matches all cohorts; an empty list matches no rows."""
    filtered = profiles.filter(col("current_stress_band").isin(list(bands)))
    if cohorts is None:
        return filtered
    cohort = col("cohort")
    return filtered.filter(
        cohort.isin(list(cohorts)) | (cohort.isNull() & lit(None in cohorts))
    )


def intervention_view(profiles: DataFrame) -> DataFrame:
    """Select and alias the nine profile columns shown in an adviser's intervention list."""
    return profiles.select(*named(**_LIST_COLUMNS))


def intervention_candidates(
    profiles: DataFrame,
    bands: Sequence[str] = rules.AT_RISK_BANDS,
    cohorts: Sequence[str | None] | None = None,
    count: int = DEFAULT_WORKLIST_SIZE,
) -> DataFrame:
    """Return the highest-priority users in a segment, in rank order."""
    segment = intervention_view(segment_filter(profiles, bands, cohorts))
    return get_top_rows(
        segment, priority_sort_order("priority"), count, "priority_rank"
    )


def segment_candidates(profiles: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the intervention list for each saved filter, with the number of users that the filter matches.

    A filter selects a set of (band, cohort) groups, and only a group's top-ranked users can appear in a list. Each
    group is counted and reduced to its top N once, so filters are joined to those rows instead of to every user.
    """
    group_keys = ["band", "cohort_key"]
    sort_order = priority_sort_order("priority")
    exploded_filters = filters.select(
        "filter_id",
        "cohorts",
        coalesce("top_n", lit(DEFAULT_WORKLIST_SIZE)).alias("top_n"),
        explode(
            array_distinct(coalesce("bands", lit(list(rules.AT_RISK_BANDS))))
        ).alias("band"),
    )
    max_top_n = exploded_filters.agg(F.max("top_n")).first()[0] or 0

    # Wrap the cohort in a struct to make the join key null-safe.
    users = checkpoint(intervention_view(profiles)).withColumn(
        "cohort_key", struct("cohort")
    )
    matched_groups = (
        users.groupBy(*group_keys)
        .agg(*named(cell_users="count(*)"))
        .join(exploded_filters, "band")
        .filter(
            "cohorts IS NULL OR exists(cohorts, entry -> entry <=> cohort_key.cohort)"
        )
        .select(
            "filter_id",
            "top_n",
            *group_keys,
            *named(segment_users="sum(cell_users) OVER (PARTITION BY filter_id)"),
        )
    )
    top_users = get_top_rows_per_group(
        users, group_keys, sort_order, max_top_n, "cell_rank"
    )
    candidates = top_users.join(matched_groups, group_keys).filter("cell_rank <= top_n")
    return (
        get_top_rows_per_group(
            candidates, ["filter_id"], sort_order, max_top_n, "place"
        )
        .filter("place <= top_n")
        .select(
            "filter_id",
            *named(priority_rank="bigint(place)"),
            "segment_users",
            *_LIST_COLUMNS,
        )
    )
