"""The seven models and their dependencies."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from finstress.operators import cashflow, marts, scores, signals, staging, velocity
from finstress.sources.tables import read_history

MODEL_NAMES = (
    "stage_transactions",
    "spend_velocity",
    "income_signals",
    "stress_scores",
    "cohort_health",
    "user_risk_profile",
    "kpi_summary",
)


class Models:
    """Lazy DataFrames over the transaction and user tables. No rows are processed until a model is used.

    Set ``on_demand`` when models are queried for a few columns at a time; see ``staging.stage_transactions``.
    Pass ``transaction_count``, if known, to avoid an extra scan in ``spend_velocity``.
    """

    def __init__(
        self,
        transactions: DataFrame,
        users: DataFrame,
        on_demand: bool = False,
        transaction_count: int | None = None,
    ):
        self.transactions = transactions
        self.users = users
        self.on_demand = on_demand
        self.transaction_count = transaction_count

    @classmethod
    def read(cls, spark: SparkSession, source: str, on_demand: bool = False) -> Models:
        """Create the models from the history stored in a source folder."""
        return cls(*read_history(spark, source), on_demand)

    @cached_property
    def stage_transactions(self) -> DataFrame:
        return staging.stage_transactions(
            self.transactions, self.users, on_demand=self.on_demand
        )

    @cached_property
    def spend_velocity(self) -> DataFrame:
        return velocity.spend_velocity(
            self.transactions, self.users, row_count=self.transaction_count
        )

    @cached_property
    def monthly_cashflow(self) -> DataFrame:
        return cashflow.monthly_cashflow(self.transactions, self.users)

    @cached_property
    def income_signals(self) -> DataFrame:
        return signals.income_signals(
            cashflow.compute_exact_cashflow(self.transactions, self.users)
        )

    @cached_property
    def stress_scores(self) -> DataFrame:
        return scores.stress_scores(self.income_signals)

    @cached_property
    def cohort_health(self) -> DataFrame:
        return marts.cohort_health(self.stress_scores)

    @cached_property
    def user_risk_profile(self) -> DataFrame:
        return marts.user_risk_profile(self.stress_scores)

    @cached_property
    def kpi_summary(self) -> DataFrame:
        return marts.kpi_summary(self.stress_scores)

    def register_views(self) -> None:
        """Register each of the seven models as a temp view with the same name."""
        for name in MODEL_NAMES:
            getattr(self, name).createOrReplaceTempView(name)
