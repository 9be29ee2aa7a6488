"""Test that data quality checks detect injected defects."""

import pytest

from finstress.operators import quality
from finstress.sources.tables import read_history
from tests.support import make_transaction, user, write_tables


def collect_check_results(checks_df):
    return {
        (row.table_name, row.check_name): (row.observed, row.passed)
        for row in checks_df.collect()
    }


def test_volume_gate_enforces_minimum_row_counts(spark):
    assert collect_check_results(
        quality.source_volume_gate(spark.range(999), spark.range(100))
    ) == {
        ("raw_transactions", "min_rows"): (999, False),
        ("raw_users", "min_rows"): (100, True),
    }
    quality.require_passed(
        quality.source_volume_gate(
            spark.range(5), spark.range(1), quality.Minimums(5, 1)
        )
    )


def test_source_tests_detect_injected_defects(spark, tmp_path):
    transactions = [
        make_transaction("repeated", "u", None, kind=txn_type)
        for txn_type in ("refund", "refund", None)
    ]
    transactions += [make_transaction(None, "u", None)] * 2
    source = write_tables(
        tmp_path,
        raw_transactions=transactions,
        raw_users=[user("u", ""), user("U", "recovering ")],
    )
    assert collect_check_results(
        quality.source_tests(*read_history(spark, source))
    ) == {
        ("raw_transactions", "unique"): (1, False),
        ("raw_transactions", "not_null"): (2, False),
        ("raw_transactions", "accepted_values"): (1, False),
        ("raw_users", "unique"): (0, True),
        ("raw_users", "not_null"): (0, True),
        ("raw_users", "accepted_values"): (2, False),
    }


def test_quality_error_reports_all_failed_output_checks(spark):
    profiles_df = spark.sql(
        "SELECT explode(array(NULL, -0.1D, 0D, 1D, 1.2D)) AS current_stress_score"
    )
    cohort_health_df = spark.sql("SELECT explode(array('a', 'a', 'A', NULL)) AS cohort")
    with pytest.raises(quality.QualityError) as exc_info:
        quality.require_passed(
            quality.output_quality_checks(profiles_df, cohort_health_df)
        )
    assert set(str(exc_info.value).split("; ")) == {
        "score_present on user_risk_profile: found 1",
        "score_range on user_risk_profile: found 2",
        "cohort_coverage on cohort_health: found 2",
    }
