"""Change detection between two snapshots of the scores or profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from finstress.functions import scoring
from finstress.functions.formulas import with_columns, named
from finstress.operators.cashflow import USER_MONTH

_WAS_AT_RISK, _IS_AT_RISK = (
    f"coalesce({scoring.is_at_risk(band)}, false)" for band in ("old_band", "new_band")
)
_ALERT_TYPE = f"""CASE WHEN {_IS_AT_RISK} AND NOT {_WAS_AT_RISK} THEN 'entered'
                       WHEN {_WAS_AT_RISK} AND NOT {_IS_AT_RISK} THEN 'cleared'
                       WHEN old_band = 'HIGH' AND new_band = 'CRITICAL' THEN 'escalated' END"""
_ALERT_COLUMNS = ("alert_type", "old_band", "new_band", "old_score", "new_score")


def restatements(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return dated user-months whose rounded score was ``added``, ``removed`` or ``changed``."""
    change_type = "CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        _join_old_and_new_scores(old_scores, new_scores)
        .filter("old_score IS DISTINCT FROM new_score")
        .select(
            *USER_MONTH,
            *named(change_type=change_type),
            "old_score",
            "new_score",
            "old_band",
            "new_band",
        )
    )


def band_changes(old_profiles: DataFrame, new_profiles: DataFrame) -> DataFrame:
    """Return users who ``entered`` the at-risk bands, ``escalated`` from HIGH to CRITICAL, or were ``cleared``."""
    old = old_profiles.select(
        "user_id",
        *named(old_band="current_stress_band", old_score="current_stress_score"),
    )
    new = new_profiles.select(
        "user_id",
        *named(new_band="current_stress_band", new_score="current_stress_score"),
        "intervention_priority",
    )
    return _classify_alerts(old.join(new, "user_id", "full")).select(
        "user_id", *_ALERT_COLUMNS, "intervention_priority"
    )


def band_crossings(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return alerts like ``band_changes``, but per dated user-month. An unscored month counts as not at risk."""
    # Unlike a join on user and month, grouping needs no shuffle when both sides are already partitioned by user.
    old, new = _prefix_score_columns(old_scores, new_scores)
    agg_exprs = {
        name: f"max({name})"
        for name in ("old_score", "old_band", "new_score", "new_band")
    }
    comparison = (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy(*USER_MONTH)
        .agg(*named(**agg_exprs))
    )
    return _classify_alerts(comparison).select(*USER_MONTH, *_ALERT_COLUMNS)


def _classify_alerts(comparison: DataFrame) -> DataFrame:
    return with_columns(comparison, alert_type=_ALERT_TYPE).filter(
        "alert_type IS NOT NULL"
    )


def _join_old_and_new_scores(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    old, new = _prefix_score_columns(old_scores, new_scores)
    return old.join(new, list(USER_MONTH), "full")


def _prefix_score_columns(
    old_scores: DataFrame, new_scores: DataFrame
) -> list[DataFrame]:
    return [
        scores.filter("txn_month IS NOT NULL").select(
            *USER_MONTH,
            *named(
                **{
                    f"{prefix}_score": "behavioral_stress_score",
                    f"{prefix}_band": "stress_band",
                }
            ),
        )
        for prefix, scores in (("old", old_scores), ("new", new_scores))
    ]
