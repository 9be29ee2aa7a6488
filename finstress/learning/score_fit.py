"""Fit component weights to the stress labels and calibrate scores to probabilities."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType

from finstress import rules
from finstress.cluster.scratch import checkpoint
from finstress.functions.formulas import with_columns, named
from finstress.operators.scores import SCORE_POINTS
from finstress.sources.schemas import schema_of
from finstress.sources.tables import create_report_df

_WEIGHTS_SCHEMA = schema_of(
    term=StringType(),
    training_rows=LongType(),
    standard_weight=DoubleType(),
    coefficient=DoubleType(),
)
_TERMS = {"intercept": "1D", **{name: f"score_{name}" for name in rules.COMPONENTS}}
_GRADIENT_TOLERANCE = 1e-8
_MAX_ITERATIONS = 200


def fit_score_weights(labelled_df: DataFrame, penalty: float = 0.001) -> DataFrame:
    """Fit a logistic regression on the unscaled components and return its coefficients with the standard weights.

    Minimises mean log loss plus ``penalty / 2`` times the sum of squared component coefficients.
    Coefficients are null unless both classes are present.
    """
    train_df = checkpoint(
        labelled_df.select(*named(label="double(is_stressed)", **_TERMS))
    )
    n_rows, n_stressed = train_df.selectExpr("count(*)", "count_if(label = 1)").first()
    coefs = (
        _fit_newton(train_df, n_stressed / n_rows, penalty)
        if 0 < n_stressed < n_rows
        else {}
    )
    weights = {name: weight / 100 for name, weight in rules.STANDARD_WEIGHTS.items()}
    report_rows = [
        {
            "term": term,
            "training_rows": n_rows,
            "standard_weight": weights.get(term),
            "coefficient": coefs.get(term),
        }
        for term in _TERMS
    ]
    return create_report_df(labelled_df.sparkSession, report_rows, _WEIGHTS_SCHEMA)


def _fit_newton(
    train_df: DataFrame, positive_rate: float, penalty: float
) -> dict[str, float]:
    """Fit the coefficients using Newton's method with step halving, running one aggregation per iteration.

    Reversals can push a component as low as minus one million. MLlib's L-BFGS then needs hundreds of passes over
    the data or stops before converging. Using the full Hessian takes about six passes, and a few dozen at worst.
    """
    ridge = np.diag([0.0] + [penalty] * len(rules.COMPONENTS))
    best_coefs = np.zeros(len(_TERMS))
    step = np.zeros(len(_TERMS))
    best_loss = np.inf
    best_coefs[0] = np.log(positive_rate / (1 - positive_rate))
    for _ in range(_MAX_ITERATIONS):
        coefs = best_coefs - step
        loss, gradient, hessian = _log_loss(train_df, coefs)
        loss = loss + coefs @ ridge @ coefs / 2
        gradient = gradient + ridge @ coefs
        if np.abs(gradient).max() < _GRADIENT_TOLERANCE:
            return dict(zip(_TERMS, coefs.tolist()))
        if loss <= best_loss * (1 + 1e-12):
            best_coefs = coefs
            best_loss = loss
            step = np.linalg.solve(hessian + ridge, gradient)
        else:
            step /= 2
    raise ArithmeticError("the weights did not settle")


def _log_loss(
    train_df: DataFrame, coefs: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log loss, its gradient and its Hessian."""
    df = with_columns(
        train_df,
        margin=" + ".join(
            f"{c!r}D * {term}" for c, term in zip(coefs.tolist(), _TERMS)
        ),
    )
    df = with_columns(
        df,
        miss="1 / (1 + exp(-margin)) - label",
        doubt="1 / (2 + exp(margin) + exp(-margin))",
    )
    loss, *derivatives = df.selectExpr(
        "avg(greatest(margin, 0) - label * margin + log1p(exp(-abs(margin))))",
        *(f"avg(miss * {term})" for term in _TERMS),
        *(
            f"sum(doubt * {a} * {b}) / count(*)"
            for a, b in combinations_with_replacement(_TERMS, 2)
        ),
    ).collect()[0]
    upper_triangle = np.zeros((len(_TERMS), len(_TERMS)))
    upper_triangle[np.triu_indices(len(_TERMS))] = derivatives[len(_TERMS) :]
    return (
        loss,
        np.array(derivatives[: len(_TERMS)]),
        upper_triangle + np.triu(upper_triangle, 1).T,
    )


def calibrate_scores(labelled_df: DataFrame) -> DataFrame:
    """Estimate the probability of a positive stress label for each distinct score using isotonic regression.

    The regression is fitted on one weighted point per distinct score, about 10,000 regardless of data volume.
    """
    score_counts = checkpoint(
        labelled_df.groupBy(*named(score_bp=f"floor({SCORE_POINTS})")).agg(
            *named(user_months="count(*)", stressed_months="count_if(is_stressed)")
        )
    )
    train_df = with_columns(
        score_counts, score="double(score_bp)", share="stressed_months / user_months"
    )
    if score_counts.isEmpty():
        return train_df.select(
            *score_counts.columns, *named(stress_probability="share")
        )
    regression = IsotonicRegression(
        featuresCol="score",
        labelCol="share",
        weightCol="user_months",
        predictionCol="stress_probability",
    )
    return regression.fit(train_df).transform(train_df).drop("score", "share")
