"""The staging, intermediate and mart layers with their narrower published schemas, built per target."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from finstress.cluster.concurrency import run_concurrently
from finstress.cluster.folders import HadoopPath
from finstress.cluster.scratch import ScratchSpace
from finstress.functions.formulas import project
from finstress.functions.scoring import is_at_risk
from finstress.operators.marts import MARTS, PROFILE_COMPONENTS, SCORE_INPUTS
from finstress.plans.models import Models
from finstress.plans.runs import exclusive
from finstress.sources.warehouse import CODEC, Warehouse

TARGETS = ("dev", "prod")

_VIEW_LAYERS = {
    "stage_transactions": "staging",
    "income_signals": "intermediate",
    "stress_scores": "intermediate",
}
_STORED_MODELS = ("cohort_health", "user_risk_profile")
LAYERS = {**_VIEW_LAYERS, **dict.fromkeys(_STORED_MODELS, "marts")}

# Columns excluded from the published schemas.
_DIAGNOSTICS = ("income_events", "spend_stddev_3m", "income_2m_ago")
_UNPUBLISHED_COLUMNS = {
    "income_signals": _DIAGNOSTICS,
    "stress_scores": _DIAGNOSTICS,
    "user_risk_profile": ("rolling_3m_avg_stress", *PROFILE_COMPONENTS),
}
_AT_RISK_COUNT_EXPRS = {
    "stress_scores": f"count_if({is_at_risk('stress_band')})",
    "cohort_health": "coalesce(sum(critical_count + high_count), 0)",
    "user_risk_profile": f"count_if({is_at_risk('current_stress_band')})",
}


def select_published_columns(model: str, df: DataFrame) -> DataFrame:
    """Drop the columns that are excluded from the model's published schema."""
    return df.drop(*_UNPUBLISHED_COLUMNS.get(model, ()))


def build_layers(
    spark: SparkSession, source: str, output: str, target: str = "dev"
) -> Warehouse:
    """Build one target and return the warehouse at ``<output>/<target>/marts`` with its two mart tables.

    Every model can then be queried as described in ``open_layers``; only the marts are materialized. A failed
    model raises before anything downstream is published.
    """
    folder = _marts_folder(output, target)
    with exclusive(spark, folder), ScratchSpace(spark, "layers", CODEC) as scratch:
        warehouse = Warehouse(spark, folder)
        scores = scratch.keep(
            Models.read(spark, source).stress_scores.select(*SCORE_INPUTS)
        )
        tables = {
            model: select_published_columns(model, MARTS[model](scores))
            for model in _STORED_MODELS
        }
        run_concurrently(
            spark,
            *(partial(warehouse.replace, model, df) for model, df in tables.items()),
        )
        warehouse.publish(source=HadoopPath(spark, source).qualified())
    return open_layers(spark, output, target)


def open_layers(spark: SparkSession, output: str, target: str = "dev") -> Warehouse:
    """Register each model of a built target as the temp view ``<target>_<layer>_<model>``, in any session.

    The marts reflect the last build. The other layers are views over the current contents of that build's source.
    """
    warehouse = Warehouse(spark, _marts_folder(output, target))
    if "source" not in warehouse.notes:
        raise LookupError(f"the target {target} has not been built in {output}")
    models = Models.read(spark, warehouse.notes["source"], on_demand=True)
    for model, layer in LAYERS.items():
        df = (
            select_published_columns(model, getattr(models, model))
            if model in _VIEW_LAYERS
            else warehouse.table(model)
        )
        df.createOrReplaceTempView(f"{target}_{layer}_{model}")
    return warehouse


def describe_layers(spark: SparkSession, output: str, target: str = "dev") -> DataFrame:
    """Return the column count, row count, latest month and at-risk count of each model view in a built target."""
    open_layers(spark, output, target)

    def describe_model(model: str, layer: str) -> DataFrame:
        df = spark.table(f"{target}_{layer}_{model}")
        return project(
            df,
            layer=f"'{layer}'",
            model=f"'{model}'",
            column_count=str(len(df.columns)),
            row_count="count(*)",
            newest_month=(
                "max(latest_month)"
                if "latest_month" in df.columns
                else "max(txn_month)"
            ),
            at_risk=_AT_RISK_COUNT_EXPRS.get(model, "bigint(NULL)"),
        )

    return reduce(
        DataFrame.union,
        (describe_model(model, layer) for model, layer in LAYERS.items()),
    )


def _marts_folder(output: str, target: str) -> str:
    if target not in TARGETS:
        raise ValueError(
            f"the target must be one of {', '.join(TARGETS)}, not {target!r}"
        )
    return f"{output}/{target}/marts"
