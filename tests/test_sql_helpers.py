"""Test the scoring helper functions through Spark SQL."""

import pytest

from finstress import rules
from finstress.functions.sql_helpers import register_sql_helpers
from finstress.plans.models import MODEL_NAMES, Models


@pytest.fixture(autouse=True)
def helpers(spark):
    register_sql_helpers(spark)


def evaluate_sql_function(spark, function_name, cases):
    return dict(
        zip(
            cases,
            spark.sql(
                "SELECT " + ", ".join(f"{function_name}({case})" for case in cases)
            ).first(),
        )
    )


def test_stress_band(spark):
    cases = {
        "0.2999": "LOW",
        "0.3": "MODERATE",
        "0.4999": "MODERATE",
        "0.5": "HIGH",
        "0.6999": "HIGH",
        "0.7": "CRITICAL",
        "NULL": "LOW",
    }
    assert evaluate_sql_function(spark, "stress_band", cases) == cases


def test_safe_ratio(spark):
    cases = {
        "1, 0": None,
        "1, NULL": None,
        "NULL, 1": None,
        "1, 3": 0.3333,
        "1, 32": 0.0313,
        "1, -32": -0.0313,
        "1.005, 1, 2": 1.01,
        "0.3, 0.2, 0": 2.0,
        "1e15, 3e14": 3.3333,
        "1e30, 3e29": 3.3333,
        "2.01e16, 2e16, 2": 1.01,
        "-2.01e300, 2e300, 2": -1.01,
        "2.01e-200, 2e-200, 2": 1.01,
        "2.0099999999999996e16, 2e16, 2": 1.0,
        "1e300, 0.01": 1e302,
        "1e-12, 3e-12": 0.3333,
        "250, 2, -1": 130.0,
    }
    assert evaluate_sql_function(spark, "safe_ratio", cases) == cases


def test_sql_helpers_match_model_scores(spark, mixed_book):
    Models.read(spark, mixed_book).register_views()
    assert all(spark.catalog.tableExists(name) for name in MODEL_NAMES)
    component_cols = ", ".join(f"score_{name}" for name in rules.COMPONENTS)
    comparison_df = spark.sql(
        f"""SELECT bool_and(composite_stress_score({component_cols}) = behavioral_stress_score),
                   bool_and(stress_band(behavioral_stress_score) = stress_band),
                   bool_and(safe_ratio(monthly_spend, monthly_income) <=> spend_to_income_ratio)
            FROM stress_scores"""
    )
    assert tuple(comparison_df.first()) == (True, True, True)
