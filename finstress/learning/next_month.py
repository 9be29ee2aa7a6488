"""Early-warning model that predicts which users will be in HIGH or CRITICAL stress next month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col

from finstress import rules
from finstress.functions import scoring
from finstress.functions.formulas import named
from finstress.learning.linear import LogisticModel, fit_logistic
from finstress.operators.cashflow import USER_MONTH
from finstress.operators.scores import HAS_MONTH, IS_AT_RISK, NEXT_MONTH_BAND
from finstress.operators.signals import CUMULATIVE_WINDOW

CUTOFF = date(2024, 7, 1)

# Clip features at 0, because reversals can push a component far below zero, which says nothing about stress.
_FEATURES = {
    **{f"{name}_now": f"greatest(score_{name}, 0)" for name in rules.COMPONENTS},
    **{
        f"{name}_so_far": f"avg(greatest(score_{name}, 0)) {CUMULATIVE_WINDOW}"
        for name in rules.COMPONENTS
    },
    "recent_stress": "greatest(rolling_3m_avg_stress, 0)",
    "at_risk_share": f"count_if({IS_AT_RISK}) {CUMULATIVE_WINDOW} / (count(*) {CUMULATIVE_WINDOW} + 1)",
    "newness": f"1 / count(*) {CUMULATIVE_WINDOW}",
    "has_income": "if(monthly_income > 0, 1, 0)",
    "income_rise": "greatest(-1, least(1, coalesce(try_divide(monthly_income, income_avg_3m) - 1, 0)))",
    **{f"is_{cohort}": f"if(cohort = '{cohort}', 1, 0)" for cohort in rules.COHORTS},
}
_ID_COLUMNS = (*USER_MONTH, "behavioral_stress_score")


def build_monthly_features(scores: DataFrame) -> DataFrame:
    """Build point-in-time features as of month end, and the ``next_at_risk`` label, for each score with a month."""
    label = scoring.is_at_risk(NEXT_MONTH_BAND)
    return scores.filter(HAS_MONTH).select(
        *_ID_COLUMNS, *named(next_at_risk=label, **_FEATURES)
    )


def train(features: DataFrame, cutoff: date = CUTOFF) -> LogisticModel:
    """Train on rows whose label was known before the cutoff."""
    train_df = features.filter(add_months("txn_month", 1) < cutoff)
    return fit_logistic(train_df, list(_FEATURES), "next_at_risk", penalty=0.003)


def predict(
    model: LogisticModel, features: DataFrame, since: date = CUTOFF
) -> DataFrame:
    """Predict the probability of being at risk next month for each user-month on or after ``since``."""
    predictions = model.predict(features.filter(col("txn_month") >= since))
    return predictions.select(
        *_ID_COLUMNS, "next_at_risk", *named(risk_probability="probabilities[1]")
    )
