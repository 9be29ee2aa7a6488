"""Predict the cohort of new users, and of users with a missing or invalid cohort, from their transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    get,
    lit,
    when,
)

from finstress import rules
from finstress.functions.formulas import named
from finstress.learning.linear import LogisticModel, fit_logistic
from finstress.operators.scores import score_transactions
from finstress.operators.staging import IS_DEBIT, IS_HIGH_RISK, join_users

CUTOFF = date(2024, 1, 1)

# Use only rates and means, because the users to classify have shorter histories than those in the training set.
_LOG_INCOME = "ln(if(monthly_income > 0, monthly_income, NULL))"
_LOG_SPEND = "ln(if(monthly_spend > 0, monthly_spend, NULL))"
_FEATURES = {
    "has_income": f"least(count({_LOG_INCOME}), 1)",
    "income_level": f"avg({_LOG_INCOME})",
    "income_peak": f"max({_LOG_INCOME})",
    "income_spread": f"sqrt(stddev_pop({_LOG_INCOME}))",
    "has_spread": f"if(count({_LOG_INCOME}) > 1, 1, 0)",
    "paydays": "log1p(avg(income_events))",
    "has_spend": f"least(count({_LOG_SPEND}), 1)",
    "spend_level": f"avg({_LOG_SPEND})",
    "purchase_level": f"avg({_LOG_SPEND} - ln(greatest(debits, 1)))",
    "risky_odds": "ln((sum(risky) + 0.5D) / (sum(debits) + 4))",
    "loan_odds": "ln((sum(payday_loan_count) + 0.2D) / (sum(debits) + 4))",
    **{f"mean_{name}": f"avg(greatest(score_{name}, 0))" for name in rules.COMPONENTS},
}


def build_user_features(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Build transaction-based features for each user with a profile, passing through ``cohort`` and ``created_at``."""
    scores = score_transactions(
        transactions,
        users,
        debits=f"count_if({IS_DEBIT})",
        risky=f"count_if({IS_HIGH_RISK})",
    )
    features = (
        scores.groupBy("user_id", "cohort")
        .agg(*named(**_FEATURES))
        .fillna(0, list(_FEATURES))
    )
    return join_users(features, users, "created_at")


def _is_established(cutoff: date) -> Column:
    return coalesce(
        col("cohort").isin(*rules.COHORTS) & (col("created_at") < cutoff), lit(False)
    )


def train(features: DataFrame, cutoff: date = CUTOFF) -> LogisticModel:
    """Train on users with a valid cohort whose account was created before the cutoff."""
    train_df = features.filter(_is_established(cutoff))
    return fit_logistic(
        train_df, list(_FEATURES), "cohort", penalty=0.002, classes=rules.COHORTS
    )


def predict(
    model: LogisticModel, features: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the most likely cohort and its probability for each user outside the training set.

    Both are null if the training set was empty.
    """
    confidence = when(lit(any(model.class_rows)), array_max("probabilities"))
    prediction = get(
        lit(list(model.classes)),
        (array_position("probabilities", confidence) - 1).cast("int"),
    )
    return model.predict(features.filter(~_is_established(cutoff))).select(
        "user_id",
        "cohort",
        prediction.alias("predicted_cohort"),
        confidence.alias("confidence"),
    )
