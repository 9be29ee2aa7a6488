"""Logistic regression models that are fitted with MLlib, saved as JSON and applied as column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, lit

from finstress.cluster.folders import HadoopPath
from finstress.functions.formulas import with_columns

Label = bool | str

MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class LogisticModel:
    """A model with one intercept and coefficient vector per class. Probabilities are the softmax of the margins."""

    features: Sequence[str]
    classes: Sequence[Label]
    class_rows: Sequence[int]
    intercepts: Sequence[float]
    coefficients: Sequence[Sequence[float]]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``probabilities`` array column, in the order of ``classes``."""
        margins = {
            f"_margin_{i}": " + ".join(
                [
                    f"{intercept!r}D",
                    *(f"{c!r}D * {x}" for c, x in zip(coefs, self.features)),
                ]
            )
            for i, (intercept, coefs) in enumerate(
                zip(self.intercepts, self.coefficients)
            )
        }
        softmax = ", ".join(
            f"1 / ({' + '.join(f'exp({other} - {m})' for other in margins)})"
            for m in margins
        )
        return with_columns(
            with_columns(rows, **margins), probabilities=f"array({softmax})"
        ).drop(*margins)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as the next version in ``folder``."""
        model_dir = HadoopPath(spark, folder)
        model_dir.numbered(model_dir.last_number() + 1).write_json(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LogisticModel:
        """Load the latest model version from ``folder``."""
        model_dir = HadoopPath(spark, folder)
        return cls(**model_dir.numbered(model_dir.last_number()).read_json())


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: float,
    classes: Sequence[Label] = (False, True),
) -> LogisticModel:
    """Fit an L2-regularised logistic regression.

    Minimises mean log loss plus ``penalty / 2`` times the sum of squared coefficients of the scaled features.
    Rows whose label is not in ``classes`` are dropped, and features must not be null. If fewer than two classes
    are present, the model predicts the smoothed class priors. ``df`` is scanned twice.
    """
    label_index = array_position(lit(list(classes)), col(label)) - 1
    train_df = df.select(label_index.alias("label"), *features).filter("label >= 0")
    label_counts = dict(train_df.groupBy("label").count().collect())
    class_rows = [label_counts.get(i, 0) for i in range(len(classes))]
    zero_coefs = [0.0] * len(features)

    if len(label_counts) < 2:
        intercepts = [math.log1p(count) for count in class_rows]
        coefficients = [zero_coefs] * len(classes)
    else:
        vectors = train_df.select(
            col("label").alias(
                "label",
                metadata={"ml_attr": {"type": "nominal", "num_vals": len(classes)}},
            ),
            array_to_vector(array(*features)).alias("features"),
        )
        model = LogisticRegression(
            regParam=penalty, tol=1e-5, maxIter=MAX_ITERATIONS
        ).fit(vectors)
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise ArithmeticError(
                f"the fit of {label} did not settle in {MAX_ITERATIONS} iterations"
            )
        intercepts = model.interceptVector.toArray().tolist()
        coefficients = model.coefficientMatrix.toArray().tolist()
        if len(classes) == 2:
            intercepts = [0.0, *intercepts]
            coefficients = [zero_coefs, *coefficients]
    return LogisticModel(
        list(features), list(classes), class_rows, intercepts, coefficients
    )
