"""Test that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter

import pytest

from finstress.analytics.sketches import find_heavy_hitters
from finstress.queries import estimates
from tests.by_hand import group_rows
from tests.support import collect_rows, run_duckdb_query, table_rows

WINDOW_MONTHS_AND_MIN_LOANS = {
    "users_1m": (1, 0),
    "users_3m": (3, 0),
    "users_12m": (12, 0),
    "payday_users_12m": (12, 1),
}


@pytest.fixture(params=["medium_book", "odd_book"])
def book(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(
    estimated, rows, group_cols, value_col, count_col, quantiles, rank_error
):
    groups = group_rows(rows, *group_cols)
    assert len(estimated) == len(groups)
    for row in estimated:
        sorted_values = sorted(
            record[value_col]
            for record in groups[tuple(row[col] for col in group_cols)]
        )
        assert row[count_col] == len(sorted_values)
        for name, quantile in quantiles.items():
            min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
            max_rank = min(
                math.ceil((quantile + rank_error) * len(sorted_values)) + 1,
                len(sorted_values),
            )
            assert (
                sorted_values[min_rank - 1] <= row[name] <= sorted_values[max_rank - 1]
            )


def test_cohort_percentiles(spark, book):
    estimated = collect_rows(estimates.approx_cohort_percentiles(spark, book))
    scores = run_duckdb_query(book, "stress_scores")
    quantiles = {"stress_p50": 0.5, "stress_p90": 0.9}
    group_cols = ("cohort", "txn_month")
    assert_quantiles(
        estimated,
        scores,
        group_cols,
        "behavioral_stress_score",
        "active_users",
        quantiles,
        0.002,
    )


def test_amount_quantiles(spark, book):
    purchases = [
        row
        for row in run_duckdb_query(book, "stage_transactions")
        if row["transaction_type"] == "debit"
        and row["amount"] is not None
        and math.isfinite(row["amount"])
    ]
    estimated = collect_rows(estimates.approx_amount_quantiles(spark, book))
    quantiles = {"amount_p50": 0.5, "amount_p90": 0.9, "amount_p99": 0.99}
    assert_quantiles(
        estimated,
        purchases,
        ("cohort", "category"),
        "amount",
        "txn_count",
        quantiles,
        0.002,
    )


def test_active_users(spark, book):
    user_months = [
        row for row in run_duckdb_query(book, "monthly_cashflow") if row["txn_month"]
    ]
    estimated = collect_rows(estimates.approx_active_users(spark, book))
    rows_by_cohort_month = group_rows(user_months, "cohort", "txn_month")
    assert Counter((row["cohort"], row["txn_month"]) for row in estimated) == Counter(
        rows_by_cohort_month.keys()
    )
    rows_by_cohort = group_rows(user_months, "cohort")
    for row in estimated:
        window_end = row["txn_month"]
        for name, (window_months, min_loans) in WINDOW_MONTHS_AND_MIN_LOANS.items():
            user_ids = {
                record["user_id"]
                for record in rows_by_cohort[row["cohort"],]
                if 0
                <= (window_end.year - record["txn_month"].year) * 12
                + window_end.month
                - record["txn_month"].month
                < window_months
                and record["payday_loan_count"] >= min_loans
            }
            assert abs(row[name] - len(user_ids)) <= 0.05 * len(user_ids)


def assert_heavy_hitters(heavy_hitters_df, rows):
    estimated_counts = {
        (row.column_name, row.column_value): row.est_count
        for row in heavy_hitters_df.collect()
    }
    columns = ("user_id", "merchant_name")
    exact_counts = Counter(
        (name, row[name]) for row in rows for name in columns if row[name] is not None
    )
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= set(estimated_counts)
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.009 * len(rows)
        assert abs(estimate - exact_counts[key]) <= 0.001 * len(rows)


def test_heavy_hitters(spark, book):
    assert_heavy_hitters(
        estimates.approx_heavy_hitters(spark, book),
        table_rows(book, "raw_transactions"),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000, numPartitions=3).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'spread out' WHEN id % 10000 < 89 THEN 'too rare' ELSE string(id) END AS user_id",
        "if(id >= 198000, 'all at the end', string(id % 50000)) AS merchant_name",
    )
    assert_heavy_hitters(find_heavy_hitters(df), collect_rows(df))


def test_empty_input_has_no_heavy_hitters(spark, empty_book):
    assert estimates.approx_heavy_hitters(spark, empty_book).isEmpty()
