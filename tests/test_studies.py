"""Test studies against Python references where the SQL definition is missing or covers only short histories."""

import random
from datetime import date
from fractions import Fraction

import numpy as np
import pytest

from finstress.analytics import histories
from finstress.analytics.validation import weight_scenarios
from finstress.operators.periods import tag_stress_periods
from finstress.queries import studies
from finstress.sources.tables import read_source
from tests import by_hand
from tests.support import (
    assert_same_rows,
    day,
    collect_rows,
    run_duckdb_query,
    table_rows,
    make_transaction,
    user,
    write_tables,
)


def get_month_start(month_index: int) -> date:
    return date(month_index // 12, month_index % 12 + 1, 1)


def test_calendar_filled_scores(spark, mixed_book):
    cashflow = by_hand.compute_cashflow(
        table_rows(mixed_book, "raw_transactions"), table_rows(mixed_book, "raw_users")
    )
    dated_scores = [row for row in by_hand.compute_scores(cashflow) if row["txn_month"]]
    gap_filled_rows = []
    for (user_id,), rows in by_hand.group_rows(dated_scores, "user_id").items():
        rows_by_month = {
            row["txn_month"].year * 12 + row["txn_month"].month - 1: row for row in rows
        }
        for month_index in range(min(rows_by_month), max(rows_by_month) + 1):
            row = rows_by_month.get(month_index) or {
                **dict.fromkeys(rows[0]),
                "user_id": user_id,
                "payday_loan_count": 0,
            }
            overrides = {
                "txn_month": get_month_start(month_index),
                "monthly_income": row["monthly_income"] or Fraction(0),
            }
            gap_filled_rows.append(
                {**row, **overrides, "standard_score": row["behavioral_stress_score"]}
            )
    expected = [
        {
            "user_id": row["user_id"],
            "txn_month": row["txn_month"],
            "is_filled": row["standard_score"] is None,
            "monthly_income": row["monthly_income"],
            "income_drop_flag": row["income_drop_flag"],
            "filled_score": row["behavioral_stress_score"],
            "filled_band": row["stress_band"],
            "standard_score": row["standard_score"],
        }
        for row in by_hand.as_floats(by_hand.compute_scores(gap_filled_rows))
    ]
    assert any(row["is_filled"] for row in expected)
    assert_same_rows(studies.calendar_filled_scores(spark, mixed_book), expected)


def test_ewma_is_accurate_over_long_history(models_of):
    rng = random.Random(5)
    categories = ["gambling", "rent", "atm_cash", "payday_loan"]
    transactions = [
        make_transaction(
            f"t{n}", "u", str(get_month_start(1800 * 12 + n)), rng.choice(categories)
        )
        for n in range(2800)
    ]
    rows = collect_rows(
        histories.compute_stress_ewma(models_of(transactions).stress_scores).orderBy(
            "txn_month"
        )
    )
    assert len(rows) == len(transactions)
    expected_ewma = rows[0]["behavioral_stress_score"]
    for row in rows:
        expected_ewma = (expected_ewma + row["behavioral_stress_score"]) / 2
        assert row["smoothed_score"] == pytest.approx(expected_ewma, abs=1e-14)


def test_period_tagging_uses_inclusive_bounds_without_duplicating_rows(
    spark, worked_book, tmp_path
):
    date_ranges = [("2024-02-01", "2024-02-03"), ("2024-02-03", "2024-02-05")]
    date_ranges += [("2024-04-07", "2024-04-01"), ("2024-04-01", None)]
    periods = [
        {"user_id": "u1", "start_date": day(start), "end_date": day(end)}
        for start, end in date_ranges
    ]
    periods = read_source(
        spark, write_tables(tmp_path, stress_periods=periods), "stress_periods"
    )
    tagged_rows = tag_stress_periods(
        read_source(spark, worked_book, "raw_transactions"), periods
    ).collect()
    assert len(tagged_rows) == 18
    assert sorted(row.transaction_id for row in tagged_rows if row.in_period) == [
        "t03",
        "t04",
        "t05",
    ]


def test_multi_pass_weight_scenarios_match_sql_definition(spark, odd_book, odd_models):
    scenarios_df = weight_scenarios(
        odd_models.stress_scores,
        read_source(spark, odd_book, "score_weights"),
        per_pass=2,
    )
    assert_same_rows(scenarios_df, run_duckdb_query(odd_book, "weight_scenarios"))


def solve_stress_levels(source):
    base_stress = {
        row["user_id"]: row["lifetime_avg_stress"]
        for row in run_duckdb_query(source, "user_risk_profile")
    }
    edges = {
        (row["user_id"], row["merchant_name"])
        for row in table_rows(source, "raw_transactions")
        if row["user_id"] in base_stress
        and row["transaction_type"] == "debit"
        and row["merchant_name"] is not None
    }
    user_index, merchant_index = (
        {node_id: i for i, node_id in enumerate(set(node_ids))}
        for node_ids in zip(*edges)
    )
    adjacency = np.zeros((len(user_index), len(merchant_index)))
    for user_id, merchant in edges:
        adjacency[user_index[user_id], merchant_index[merchant]] = 1
    to_users = adjacency / adjacency.sum(1)[:, None]
    to_merchants = adjacency.T / adjacency.sum(0)[:, None]
    levels = np.linalg.solve(
        2 * np.eye(len(user_index)) - to_users @ to_merchants,
        [base_stress[node_id] for node_id in user_index],
    )
    node_groups = [
        ("user", user_index, adjacency.sum(1), levels),
        ("merchant", merchant_index, adjacency.sum(0), to_merchants @ levels),
    ]
    return {
        (node_type, node_id): (degree, level)
        for node_type, *columns in node_groups
        for node_id, degree, level in zip(*columns)
    }


def assert_propagation_matches_solution(spark, source):
    expected = solve_stress_levels(source)
    nodes = studies.merchant_stress_propagation(spark, source).collect()
    assert len(nodes) == len(expected)
    for node in nodes:
        assert (node.link_count, node.stress_level) == pytest.approx(
            expected[node.node_type, node.node_id], 1e-9, 1e-9
        )


def test_propagation_matches_linear_system_solution(spark, mixed_book):
    assert_propagation_matches_solution(spark, mixed_book)


def test_propagation_converges_on_path_graph(spark, tmp_path):
    transactions = [
        make_transaction(
            f"t{n}-{offset}",
            f"u{n}",
            "2024-01-06",
            "payday_loan" if n < 3 else "rent",
            merchant_name=f"m{n + offset}",
        )
        for n in range(40)
        for offset in (0, 1)
    ]
    source = write_tables(
        tmp_path,
        raw_transactions=transactions,
        raw_users=[user(f"u{n}") for n in range(40)],
    )
    assert_propagation_matches_solution(spark, source)
