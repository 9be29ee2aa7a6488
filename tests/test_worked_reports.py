"""Test reports and studies on the worked example dataset against hand-calculated results."""

import math
from datetime import date

import pytest

from finstress.analytics.backtest import backtest_interventions
from finstress.queries import dashboard, feeds, models, quality, studies
from finstress.sources.tables import read_history
from tests.support import (
    assert_same_rows,
    day,
    make_message,
    table_rows,
    make_transaction,
    user,
    write_tables,
)

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))
STRAINED = "financially_distressed"
GIG = "gig_worker"


@pytest.fixture(scope="module")
def book(worked_book, tmp_path_factory):
    """Extend the worked example dataset with stress labels, merchants, user attributes and all auxiliary tables."""
    txns_by_id = {
        row["transaction_id"]: row
        for row in table_rows(worked_book, "raw_transactions")
    }
    for txn_id, label in {
        "t01": False,
        "t03": False,
        "t04": True,
        "t07": True,
        "t10": True,
        "t13": False,
    }.items():
        txns_by_id[txn_id]["is_stress_period"] = label
    for txn_id, merchant in {
        "t05": "Cash",
        "t07": "Fast",
        "t08": "Easy",
        "t09": " cash ",
        "t10": "Casino",
    }.items():
        txns_by_id[txn_id]["merchant_name"] = merchant
    date_ranges = [
        ("02-01", "02-03"),
        ("02-01", "02-03"),
        ("02-04", "02-04"),
        ("04-07", "04-09"),
        ("03-05", "03-01"),
    ]
    messages = [
        make_message(1, "2025-01-01T10:00", {**txns_by_id["t10"], "user_id": "u4"}),
        make_message(2, "2025-01-01T10:00", {**txns_by_id["t15"], "amount": 120.0}),
        make_message(3, "2025-01-01T09:00", {**txns_by_id["t15"], "amount": 900.0}),
        make_message(
            4, "2025-01-01T23:59", make_transaction(None, "u1", None, kind="refund")
        ),
    ]
    return write_tables(
        tmp_path_factory.mktemp("book"),
        raw_transactions=txns_by_id.values(),
        raw_users=[
            user("u1", STRAINED, age=34, avg_monthly_income=3600.0),
            user("u2", GIG, age=39, avg_monthly_income=0.0),
            user("u3", STRAINED, age=-1),
            user("u4", "high_earner"),
        ],
        stress_periods=[
            dict(
                user_id="u1",
                start_date=day(f"2024-{start}"),
                end_date=day(f"2024-{end}"),
            )
            for start, end in date_ranges
        ],
        transaction_feed=messages * 2,
        segment_filters=[
            {"filter_id": 1},
            {"filter_id": 2, "bands": ["LOW", "MODERATE"], "top_n": 1},
        ],
        score_weights=[{"weight_set_id": 1, "impulse_spend": 100}],
    )


# Maps each query to (row filter, columns to compare, expected rows).
CASES = {
    models.latest_user_month: (
        "true",
        "user_id txn_month behavioral_stress_score",
        [("u1", APR, 1.0), ("u2", MAR, 0.3), ("u3", APR, 0.2)],
    ),
    dashboard.cohort_trend: (
        "month(txn_month) IN (1, 3)",
        "txn_month cohort avg_stress",
        [(JAN, STRAINED, 0.0259), (JAN, GIG, 0.2), (MAR, GIG, 0.3)],
    ),
    dashboard.component_breakdown: (
        f"cohort = '{GIG}' AND (component_value > 0 OR NOT in_stacked_chart)",
        "component component_value in_stacked_chart",
        [
            ("spend_pressure", 0.333, False),
            ("high_risk_exposure", 0.333, True),
            ("income_shock", 0.0, False),
            ("impulse_spend", 0.667, True),
        ],
    ),
    dashboard.cohort_latest: (
        "true",
        "cohort txn_month active_users stress_score_stddev avg_spend_to_income pct_using_payday_loans",
        [(STRAINED, APR, 2, 0.5657, 2.0, 50.0), (GIG, MAR, 1, None, 1.5, 0.0)],
    ),
    dashboard.cohort_persistence: (
        "true",
        "cohort stress_persistence_rate",
        [(STRAINED, 0.33335), (GIG, 0.0)],
    ),
    dashboard.distinct_cohorts: ("true", "cohort", [(STRAINED,), (GIG,)]),
    dashboard.segment_health_rollup: (
        "rolled_up >= 6",
        "rolled_up age_decade user_count at_risk_users avg_current_stress avg_priority",
        [
            (6, 30, 2, 1, 0.65, 0.465),
            (6, None, 1, 0, 0.2, 0.1),
            (7, None, 3, 1, 0.5, 1.03 / 3),
        ],
    ),
    dashboard.segment_candidates: (
        "true",
        "filter_id priority_rank segment_users user_id priority",
        [(1, 1, 1, "u1", 0.78), (2, 1, 2, "u2", 0.15)],
    ),
    quality.feed_tests: (
        "true",
        "check_name column_name observed passed",
        [
            ("unique", "transaction_id", 1, False),
            ("not_null", "transaction_id", 1, False),
            ("accepted_values", "transaction_type", 1, False),
        ],
    ),
    quality.staging_reconciliation: (
        "month(txn_month) = 1",
        "outcome txn_count total_amount",
        [("income", 2, 5000.0), ("spend", 3, 1140.0), ("unknown_user", 1, 99.0)],
    ),
    quality.unscored_users: (
        "true",
        "user_id status last_month months_behind",
        [("u2", "stale", MAR, 1), ("u4", "no_transactions", None, None)],
    ),
    feeds.score_restatements: (
        "true",
        "user_id txn_month change_type old_score new_score",
        [
            ("u2", JAN, "removed", 0.2, None),
            ("u3", JAN, "changed", 0.01, 0.02),
            ("u4", JAN, "added", None, 0.2),
        ],
    ),
    studies.profile_history: (
        "user_id = 'u1'",
        "txn_month active_months lifetime_avg_stress high_stress_months total_payday_loans intervention_priority",
        [
            (JAN, 1, 0.0417, 0, 0, 0.0209),
            (FEB, 2, 0.3834, 1, 0, 0.5125),
            (APR, 3, 0.5889, 2, 2, 0.78),
        ],
    ),
    studies.stress_episodes: (
        "true",
        "user_id start_month end_month episode_months peak_score payday_loans recovered_month",
        [("u1", FEB, APR, 2, 1.0, 2, None)],
    ),
    studies.score_drivers: (
        "true",
        "user_id driver_rank component contribution",
        [
            ("u1", 1, "spend_pressure", 0.25),
            ("u1", 2, "income_irregular", 0.2),
            ("u1", 3, "income_shock", 0.2),
        ],
    ),
    studies.declared_income_gap: (
        "true",
        "user_id active_months months_without_income observed_income income_ratio",
        [
            ("u1", 3, 0, 1800.0, 0.5),
            ("u2", 3, 1, 4000 / 3, None),
            ("u3", 3, 1, 4000 / 3, None),
        ],
    ),
    studies.band_transitions: (
        "from_band = 'LOW'",
        "cohort to_band moves probability",
        [
            (STRAINED, "CRITICAL", 1, 0.5),
            (STRAINED, "LOW", 1, 0.5),
            (GIG, "LOW", 1, 0.5),
            (GIG, "MODERATE", 1, 0.5),
        ],
    ),
    studies.band_outlook: (
        "months_ahead = 2 AND expected_share > 0",
        "cohort stress_band expected_share",
        [
            (STRAINED, "CRITICAL", 0.875),
            (STRAINED, "LOW", 0.125),
            (GIG, "MODERATE", 1.0),
        ],
    ),
    studies.score_drift: (
        f"cohort = '{STRAINED}'",
        "txn_month previous_month stability_index",
        [(JAN, None, None), (FEB, JAN, math.log(3) / 6), (APR, FEB, 0.0)],
    ),
    studies.weekly_cohort_cashflow: (
        f"cohort = '{STRAINED}' AND month(txn_week) < 3",
        "txn_week txn_count weekly_income weekly_spend high_risk_spend spend_wow_delta",
        [
            (day("2024-01-01"), 2, 4000.0, 1000.0, None, None),
            (day("2024-01-08"), 2, 1000.0, 60.0, None, -940.0),
            (day("2024-01-29"), 2, 1000.0, 600.0, None, None),
            (day("2024-02-05"), 1, None, 150.0, 150.0, -450.0),
            (day("2024-02-12"), 1, 3000.0, None, None, None),
        ],
    ),
    studies.category_mix_by_band: (
        "stress_band = 'CRITICAL'",
        "category txn_count user_count spend spend_share",
        [
            ("groceries", 1, 1, 600.0, 12 / 31),
            ("atm_cash", 2, 1, 400.0, 8 / 31),
            ("payday_loan", 2, 1, 550.0, 11 / 31),
        ],
    ),
    studies.high_risk_merchants: (
        "true",
        "category merchant_rank merchant spend txn_count",
        [
            ("atm_cash", 1, "cash", 400.0, 2),
            ("payday_loan", 1, "fast", 300.0, 1),
            ("payday_loan", 2, "easy", 250.0, 1),
        ],
    ),
    studies.velocity_peaks: (
        "true",
        "user_id txn_month transaction_id rolling_7d_spend spend_acceleration_7d stress_band",
        [("u1", APR, "t08", 2300.0, 2300.0, "CRITICAL")],
    ),
    studies.merge_stress_periods: (
        "true",
        "start_date end_date days_covered periods_merged",
        [(FEB, day("2024-02-04"), 4, 2), (day("2024-04-07"), day("2024-04-09"), 3, 1)],
    ),
    studies.stress_period_spend_lift: (
        "inside_count > 0",
        "category inside_count outside_count inside_avg outside_avg lift",
        [
            ("groceries", 1, 0, 600.0, None, None),
            ("atm_cash", 1, 1, 250.0, 150.0, 5 / 3),
        ],
    ),
    studies.stress_onset_profile: (
        "true",
        "month_offset observations avg_stress at_risk_share",
        [
            (-3, 1, 0.0417, 0.0),
            (-2, 1, 0.725, 1.0),
            (-1, 1, 0.0417, 0.0),
            (0, 2, 0.8625, 1.0),
            (2, 1, 1.0, 1.0),
        ],
    ),
    studies.weight_scenarios: (
        "true",
        "stress_band trial_band user_months avg_score_change",
        [
            ("LOW", "LOW", 5, -0.09034),
            ("LOW", "CRITICAL", 1, 0.8),
            ("MODERATE", "CRITICAL", 1, 0.7),
            ("CRITICAL", "CRITICAL", 2, 0.1375),
        ],
    ),
    studies.score_threshold_curve: (
        "threshold_pct IN (0, 20, 21, 100)",
        "threshold_pct true_pos false_pos false_neg true_neg precision_rate",
        [
            (0, 3, 2, 0, 0, 0.6),
            (20, 3, 1, 0, 1, 0.75),
            (21, 2, 1, 1, 1, 2 / 3),
            (100, 1, 0, 2, 2, 1.0),
        ],
    ),
    studies.component_correlations: (
        "component_a = 'payday_dependency'",
        "component_b user_months correlation",
        [("atm_dependency", 9, 0.75), ("impulse_spend", 9, 5 / math.sqrt(160))],
    ),
}


def assert_rows(df, columns, expected):
    assert_same_rows(
        df.select(*columns.split()),
        [dict(zip(columns.split(), row)) for row in expected],
    )


@pytest.mark.parametrize("query", CASES)
def test_query_returns_expected_rows(spark, book, query):
    condition, columns, expected = CASES[query]
    assert_rows(query(spark, book).filter(condition), columns, expected)


def test_backtest_selects_top_user_at_each_month_end(spark, book):
    assert_rows(
        backtest_interventions(*read_history(spark, book), count=1),
        "list_month known_users newly_listed listed_dormant cutoff_priority known_stressed_next lift",
        [
            (JAN, 3, 1, 0, 0.1, 1, 0.0),
            (FEB, 3, 1, 0, 0.5125, 0, None),
            (MAR, 3, 0, 1, 0.5125, 1, 3.0),
            (APR, 3, 0, 0, 0.78, 0, None),
        ],
    )


def test_detects_income_shock_loan_chain_missed_bill_and_double_charge(spark, tmp_path):
    """Income drops in February and recovers in May; in between, the user misses rent and takes out payday loans."""
    income = [
        make_transaction(
            f"pay{month}", "u", f"2024-0{month}-01", "transfer_in", amount, "credit"
        )
        for month, amount in ((1, 900), (2, 100), (5, 500))
    ]
    rent = [
        make_transaction(f"rent{month}", "u", f"2024-0{month}-02", "rent", 100 * month)
        for month in (1, 2, 3)
    ]
    loan_dates = ("02-10", "03-11", "03-11", "04-11")
    loans = [
        make_transaction(f"loan{i}", "u", f"2024-{loan_date}", "payday_loan", 50)
        for i, loan_date in enumerate(loan_dates)
    ]
    source = write_tables(
        tmp_path, raw_transactions=income + rent + loans, raw_users=[user("u")]
    )

    shocks_df = studies.income_shock_recovery(spark, source)
    chains_df = studies.payday_loan_chains(spark, source)
    assert_rows(
        shocks_df,
        "shock_month shock_income baseline_income months_to_recover",
        [(FEB, 100.0, 500.0, 3)],
    )
    assert_rows(
        chains_df, "last_date loan_count total_amount", [(day("2024-03-11"), 3, 150.0)]
    )
    assert_rows(
        studies.missed_bills(spark, source),
        "txn_month category usual_amount",
        [(APR, "rent", 200.0)],
    )
    assert_rows(
        quality.double_charges(spark, source),
        "first_id copies excess_amount",
        [("loan1", 2, 50.0)],
    )
