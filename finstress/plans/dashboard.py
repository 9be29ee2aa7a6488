"""Dashboard datasets and panels, all served from the stored marts and scores of a single refresh."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from finstress import rules
from finstress.cluster.concurrency import run_concurrently
from finstress.operators import reports, worklists
from finstress.plans.runs import exclusive
from finstress.sources.tables import count_rows
from finstress.sources.warehouse import Warehouse

# Maps each dataset to its source table and transformation.
_DATASETS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "kpi_summary": ("kpi_summary", lambda kpis: kpis),
    "cohort_health": (
        "cohort_health",
        lambda health: reports.ordered_report(health, "txn_month", "cohort"),
    ),
    "rank_by_priority": ("user_risk_profile", worklists.rank_by_priority),
    "platform_timeline": ("cohort_health", reports.platform_timeline),
    "cohort_trend": ("stress_scores", reports.cohort_trend),
    "cohort_components": ("stress_scores", reports.cohort_components),
}

PANELS = (
    *("kpi", "timeline", "trend", "latest", "signals", "candidates", "persistence"),
    *("chosen_trend", "radar", "cohorts"),
)
_LABELS = {
    "cohort": "string",
    "txn_month": "date",
    "user_id": "string",
    "state": "string",
    "band": "string",
}


def write_extracts(marts: Warehouse, output: str) -> DataFrame:
    """Build the six datasets from one snapshot of the marts, publish them together, and return their row counts.

    Extracts are written to a separate warehouse; reading its files in name order preserves the row order.
    """
    with exclusive(marts.spark, output):
        extracts = Warehouse(marts.spark, output)

        def write_extract(name: str) -> DataFrame:
            table, transform = _DATASETS[name]
            return extracts.replace(name, transform(marts.table(table)))

        written = run_concurrently(
            marts.spark, *(partial(write_extract, name) for name in _DATASETS)
        )
        extracts.publish(marts_version=marts.version)
    return count_rows(dict(zip(_DATASETS, written)))


@dataclass(frozen=True)
class Dashboard:
    """Read-only dashboard queries, with one method per entry in ``PANELS``. None of them reads a source table.

    ``cohort`` selects the cohort for ``chosen_trend`` and ``radar``, defaulting to the first in code point order.
    The candidate list is filtered by ``bands`` and ``listed_cohorts``, and limited to ``count`` rows.
    """

    marts: Warehouse
    cohort: str | None = None
    bands: Sequence[str] = rules.AT_RISK_BANDS
    listed_cohorts: Sequence[str | None] | None = None
    count: int = worklists.DEFAULT_WORKLIST_SIZE

    def kpi(self) -> DataFrame:
        return self.marts.table("kpi_summary")

    def timeline(self) -> DataFrame:
        return reports.platform_timeline(self.marts.table("cohort_health"))

    def trend(self) -> DataFrame:
        return reports.cohort_trend(self.marts.table("stress_scores"))

    def latest(self) -> DataFrame:
        latest_health = reports.cohort_latest(self.marts.table("cohort_health"))
        return latest_health.select(
            "cohort", "txn_month", "pct_at_risk", "pct_using_payday_loans"
        )

    def signals(self) -> DataFrame:
        return reports.cohort_components(self.marts.table("stress_scores")).drop(
            *reports.UNSTACKED_COMPONENTS
        )

    def candidates(self) -> DataFrame:
        profiles = self.marts.table("user_risk_profile")
        return worklists.intervention_candidates(
            profiles, self.bands, self.listed_cohorts, self.count
        )

    def persistence(self) -> DataFrame:
        return reports.cohort_persistence(self.marts.table("user_risk_profile"))

    def chosen_trend(self) -> DataFrame:
        return reports.cohort_trend(self._chosen_scores())

    def radar(self) -> DataFrame:
        return reports.cohort_components(self._chosen_scores())

    def cohorts(self) -> DataFrame:
        return self.marts.table("cohort_health").select("cohort").distinct()

    def all_panels(self) -> DataFrame:
        """Return all panels in long format: one row per value, with its panel, labels and ``measure``."""
        return reduce(
            DataFrame.union,
            (_unpivot_panel(name, getattr(self, name)()) for name in PANELS),
        )

    def _chosen_scores(self) -> DataFrame:
        selected_cohort = (
            self.cohorts().agg(F.min("cohort")).first()[0]
            if self.cohort is None
            else self.cohort
        )
        return self.marts.table("stress_scores").filter(
            col("cohort") == lit(selected_cohort)
        )


def _unpivot_panel(panel: str, df: DataFrame) -> DataFrame:
    label_exprs = (
        name if name in df.columns else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in _LABELS.items()
    )
    measure_pairs = [
        f"'{name}', double({name})" for name in df.columns if name not in _LABELS
    ]
    stack_args = ", ".join(measure_pairs) or "string(NULL), double(NULL)"
    return df.selectExpr(
        f"'{panel}' AS panel",
        *label_exprs,
        f"stack({len(measure_pairs) or 1}, {stack_args}) AS (measure, measure_value)",
    )
