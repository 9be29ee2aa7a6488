"""Test spend velocity, especially for transaction histories split into blocks."""

import pytest

from finstress.operators.history_blocks import split_histories
from finstress.operators.velocity import spend_velocity, spend_velocity_days
from finstress.sources.tables import read_history
from tests.odd_book import POOLED_ACCOUNT
from tests.support import assert_same_rows, run_duckdb_query, make_transaction


def column(df, name):
    return [
        row[name]
        for row in df.filter("user_id = 'u1'").orderBy("transaction_id").collect()
    ]


def test_row_windows_match_worked_example(spark, worked_book):
    velocity_df = spend_velocity(*read_history(spark, worked_book))
    assert column(velocity_df, "rolling_7d_spend") == [
        0,
        1000,
        1000,
        1600,
        1750,
        1750,
        2050,
        2300,
        1550,
    ]
    assert column(velocity_df, "spend_acceleration_7d") == [None] * 7 + [2300, 550]


def test_date_range_windows_match_worked_example(spark, worked_book):
    velocity_df = spend_velocity_days(*read_history(spark, worked_book))
    assert column(velocity_df, "rolling_7d_spend") == [
        0,
        1000,
        0,
        600,
        750,
        0,
        550,
        550,
        800,
    ]


def test_rolling_sum_is_null_only_when_all_amounts_are_null(models_of):
    amounts = [None, None, 5.0, *[None] * 7, 2.0]
    models = models_of(
        [
            make_transaction(f"t{i:02}", "u1", None, amount=amount)
            for i, amount in enumerate(amounts)
        ]
    )
    assert column(models.spend_velocity, "rolling_7d_spend") == [
        None,
        None,
        *[5] * 7,
        None,
        2,
    ]
    assert column(models.spend_velocity, "spend_acceleration_7d") == [*[None] * 10, -3]


@pytest.mark.parametrize("large", [2e15, 1e300])
def test_rolling_sum_is_exact_after_large_amount_leaves_window(models_of, large):
    amounts = [large, *[5e7 + 0.25] * 8]
    models = models_of(
        [
            make_transaction(f"t{i}", "u1", None, amount=amount)
            for i, amount in enumerate(amounts)
        ]
    )
    assert column(models.spend_velocity, "rolling_7d_spend")[-3:] == [
        large + 300_000_001.5,
        *[350_000_001.75] * 2,
    ]


@pytest.mark.parametrize("block_rows", [1, 700])
def test_block_splitting_preserves_results(spark, medium_book, block_rows):
    velocity_df = spend_velocity(
        *read_history(spark, medium_book), block_rows=block_rows
    )
    assert_same_rows(velocity_df, run_duckdb_query(medium_book, "spend_velocity"))


def test_block_splitting_preserves_results_on_edge_cases(spark, odd_book):
    assert_same_rows(
        spend_velocity(*read_history(spark, odd_book), block_rows=1),
        run_duckdb_query(odd_book, "spend_velocity"),
    )


@pytest.mark.parametrize("day", ["2024-05-01", None])
def test_skewed_day_is_split_into_blocks(models_of, day):
    skewed_transactions = [
        make_transaction(f"t{i}", POOLED_ACCOUNT, day) for i in range(20_000)
    ]
    models = models_of(
        [
            *skewed_transactions,
            *(make_transaction(f"s{i}", "small", day) for i in range(100)),
        ]
    )
    blocks = split_histories(
        models.transactions, models.users, lead_in=29, block_rows=1000
    ).groupBy("user_id", "block")
    block_sizes = blocks.count().collect()
    assert max(row["count"] for row in block_sizes) < 1500
    assert [row["count"] for row in block_sizes if row.user_id == "small"] == [100]
