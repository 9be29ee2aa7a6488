"""Unsupervised anomaly detection on purchase amounts, using a baseline per user and category.

Purchase amounts are roughly log-normal. Each user's mean and variance are shrunk towards the category prior, so
the prior dominates for users with few purchases and the user's own history dominates for frequent buyers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from finstress.cluster.skew import join_lookup
from finstress.functions.formulas import with_columns, named
from finstress.operators.staging import (
    AMOUNT,
    IS_DEBIT,
    annotate_transactions,
    join_users,
)

Z_SCORE_THRESHOLD = 3.0

# Weight of the category prior in the mean and in the variance, as a pseudo-count of purchases.
_MEAN_PRIOR = 1
_VARIANCE_PRIOR = 6

# Floor on the log-scale standard deviation (about 10%), so that small changes in a fixed bill are not flagged.
_MIN_STDDEV = 0.1


def _get_purchases(transactions: DataFrame) -> DataFrame:
    """Return debits with a positive amount. Wrapping the category in a struct makes it a null-safe join key."""
    debits = annotate_transactions(transactions.filter(IS_DEBIT)).filter(
        f"{AMOUNT.dollars} > 0"
    )
    return with_columns(
        debits, size=f"ln({AMOUNT.dollars})", category_key="struct(category)"
    )


def fit_user_baselines(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the count, mean and sum of squared deviations of log amounts per known user and category."""
    user_baselines = (
        _get_purchases(transactions)
        .groupBy("user_id", "category_key")
        .agg(
            *named(
                purchases="count(*)",
                mean_size="avg(size)",
                scatter="var_pop(size) * count(*)",
            )
        )
    )
    return join_users(user_baselines, users)


def fit_category_priors(user_baselines: DataFrame) -> DataFrame:
    """Compute the mean of user means and the between-user and within-user variances for each category."""
    return user_baselines.groupBy("category_key").agg(
        *named(
            norm_size="avg(mean_size)",
            between_users="var_pop(mean_size)",
            within_users="coalesce(avg(try_divide(scatter, purchases - 1)), 0)",
        )
    )


def flag_anomalies(
    transactions: DataFrame,
    user_baselines: DataFrame,
    priors: DataFrame,
    z_threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Score the purchases that ``user_baselines`` was fitted on, each against the user's leave-one-out baseline.

    Excluding a purchase from its own baseline prevents an outlier from masking itself by inflating the variance.
    ``deviation`` is the z-score of the log amount. Only unusually large purchases are flagged.
    """
    baselines = join_lookup(user_baselines, priors, ["category_key"], row_id="user_id")
    df = join_lookup(
        _get_purchases(transactions), baselines, ["user_id", "category_key"]
    )
    df = with_columns(
        df,
        expected=f"(mean_size * purchases - size + {_MEAN_PRIOR} * norm_size) / (purchases - 1 + {_MEAN_PRIOR})",
        others_scatter="greatest(scatter - pow(size - mean_size, 2) * purchases / greatest(purchases - 1, 1), 0)",
    )
    degrees_of_freedom = f"greatest(purchases - 2, 0) + {_VARIANCE_PRIOR}"
    user_variance = (
        f"(others_scatter + {_VARIANCE_PRIOR} * within_users) / ({degrees_of_freedom})"
    )
    stddev = (
        f"greatest(sqrt({user_variance} + between_users / purchases), {_MIN_STDDEV}D)"
    )
    return with_columns(df, deviation=f"(size - expected) / {stddev}").select(
        "transaction_id",
        "user_id",
        "transaction_date",
        "category",
        "amount",
        *named(
            usual_amount="exp(expected)",
            deviation="deviation",
            is_unusual=f"deviation >= {z_threshold}D",
        ),
    )
