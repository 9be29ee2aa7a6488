"""Tests for ranking, segment filters and intervention lists."""

import pytest
from pyspark.sql.functions import desc_nulls_last, spark_partition_id

from finstress import rules
from finstress.cluster.ranking import add_row_numbers, get_top_rows_per_group
from finstress.cluster.scratch import checkpoint
from finstress.operators import worklists
from finstress.queries import dashboard
from tests.odd_book import generate_edge_case_tables
from tests.support import assert_same_rows, collect_rows, run_duckdb_query, write_tables


@pytest.fixture(scope="module")
def profiles(odd_models):
    return checkpoint(odd_models.user_risk_profile)


def test_row_numbers_across_range_partitions_with_skewed_key(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id % 11, 0)) AS value"
    )
    numbered_df = add_row_numbers(df, [desc_nulls_last("value"), "id"], "place")
    expected = sorted(
        collect_rows(df), key=lambda row: (-(row["value"] or -1), row["id"])
    )
    assert numbered_df.select(spark_partition_id()).distinct().count() > 4
    assert_same_rows(
        numbered_df,
        [{"place": rank, **row} for rank, row in enumerate(expected, 1)],
        ordered=True,
    )


@pytest.mark.parametrize("count", [2, 1500])
def test_top_rows_per_group_with_small_and_large_limits(spark, count):
    df = spark.range(6000).selectExpr("id", "nullif(id % 3, 0) AS side")
    expected = [
        {**row, "place": row["id"] // 3 + 1}
        for row in collect_rows(df)
        if row["id"] < 3 * count
    ]
    assert_same_rows(
        get_top_rows_per_group(df, ["side"], ["id"], count, "place"), expected
    )


@pytest.mark.parametrize(
    ("bands", "cohorts"),
    [
        ([], None),
        (rules.BANDS, []),
        (rules.BANDS, [None, "recovering"]),
        (["LOW"], None),
    ],
)
def test_candidates_are_filtered_by_segment_and_ranked_by_priority(
    profiles, bands, cohorts
):
    sort_keys = [
        (
            row["intervention_priority"] is None,
            -(row["intervention_priority"] or 0),
            row["user_id"],
        )
        for row in collect_rows(profiles)
        if row["current_stress_band"] in bands
        and (cohorts is None or row["cohort"] in cohorts)
    ]
    expected = [user_id for *_, user_id in sorted(sort_keys)[:5]]
    candidates = worklists.intervention_candidates(
        profiles, bands, cohorts, count=5
    ).collect()
    assert [(row.priority_rank, row.user_id) for row in candidates] == list(
        enumerate(expected, 1)
    )


def test_segment_filter_supports_max_int_top_n(spark, tmp_path):
    tables = generate_edge_case_tables()
    tables["segment_filters"].append(
        {"filter_id": 1, "bands": ["LOW", "HIGH"], "top_n": 2**31 - 1}
    )
    source = write_tables(tmp_path, **tables)
    assert_same_rows(
        dashboard.segment_candidates(spark, source),
        run_duckdb_query(source, "segment_candidates"),
    )
