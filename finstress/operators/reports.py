"""Datasets for the dashboard's overview, cohort and signal panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from finstress import rules
from finstress.functions import exact, scoring
from finstress.functions.formulas import with_columns, named, is_in
from finstress.operators.marts import BAND_COUNTS, COHORT_MONTH
from finstress.operators.staging import join_users

# Components that the radar chart shows but the stacked signal chart leaves out.
UNSTACKED_COMPONENTS = ("spend_pressure", "income_shock")


def ordered_report(report: DataFrame, *keys: str) -> DataFrame:
    """Sort a report for output: ascending, nulls last, strings by code point."""
    return report.orderBy(*map(asc_nulls_last, keys))


def platform_timeline(health: DataFrame) -> DataFrame:
    """Compute each month's share of users per band and a stress index that weights all cohorts equally."""
    shares = {
        f"pct_{band.lower()}": exact.percentage(
            f"sum({count_column})", "sum(active_users)"
        )
        for band, count_column in BAND_COUNTS.items()
    }
    timeline = health.groupBy("txn_month").agg(
        *named(**shares, platform_stress=exact.average("avg_stress_score"))
    )
    return ordered_report(timeline, "txn_month")


def cohort_trend(scores: DataFrame) -> DataFrame:
    """Compute the mean score per month, as one time series per cohort."""
    series = scores.groupBy("txn_month", "cohort").agg(
        *named(avg_stress=exact.average("behavioral_stress_score"))
    )
    return ordered_report(series, "txn_month", "cohort")


def cohort_components(scores: DataFrame) -> DataFrame:
    """Compute the mean of each unweighted component per cohort, rounded to three decimals."""
    means = {
        name: f"{_mean_in_thousandths(name)} / 1000D + 0D" for name in rules.COMPONENTS
    }
    return ordered_report(
        with_columns(scores, **scoring.EXACT_COMPONENTS)
        .groupBy("cohort")
        .agg(*named(**means)),
        "cohort",
    )


def _mean_in_thousandths(component: str) -> str:
    if component != scoring.EXPOSURE:
        return exact.rounded_quotient(
            f"sum({scoring.steps(component)})",
            f"count(*) * {scoring.MAX_COMPONENT_STEPS // 1000}",
        )
    # Exposures have no common denominator, so their fractional parts are summed as decimals to be independent of row
    # order. The remaining floating-point error is too small to move a mean off an exact rounding midpoint.
    nearest_integer = f"rint(score_{component})"
    mean = f"((sum({nearest_integer}) + double(sum(CAST(score_{component} - {nearest_integer} AS DECIMAL(20, 19))))) / count(*))"
    return f"signum({mean}) * {exact.round_half_up(f'abs({mean}) * 1000', lambda doubled_midpoint: 'true')}"


def component_breakdown(components: DataFrame) -> DataFrame:
    """Unpivot the cohort component means to long form for the radar and stacked charts."""
    long_form = components.unpivot(
        "cohort", list(rules.COMPONENTS), "component", "component_value"
    )
    return with_columns(
        long_form, in_stacked_chart=f"NOT {is_in('component', UNSTACKED_COMPONENTS)}"
    )


def cohort_latest(health: DataFrame) -> DataFrame:
    """Return each cohort's latest metrics. A null in the latest month falls back to the most recent non-null value."""
    latest_exprs = {
        name: f"max_by({name}, if({name} IS NULL, NULL, txn_month))"
        for name in health.columns
        if name not in COHORT_MONTH
    }
    return (
        health.dropna(subset=COHORT_MONTH)
        .groupBy("cohort")
        .agg(*named(txn_month="max(txn_month)", **latest_exprs))
    )


def cohort_persistence(profiles: DataFrame) -> DataFrame:
    """Compute the mean share of at-risk months per cohort, weighting all users equally."""
    mean_rate = exact.unrounded_average("stress_persistence_rate")
    return (
        profiles.filter("cohort IS NOT NULL")
        .groupBy("cohort")
        .agg(*named(stress_persistence_rate=mean_rate))
    )


def distinct_cohorts(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return the cohorts of users with a profile. Any user with a transaction has one, so scoring is skipped."""
    return (
        join_users(transactions.select("user_id").distinct(), users, "cohort")
        .select("cohort")
        .distinct()
    )


def segment_health_rollup(profiles: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate current stress by cohort, state and age decade, with all subtotals.

    ``rolled_up`` is the grouping id bitmask: 4, 2 and 1 mean cohort, state and decade are rolled up. The cube is
    built from pre-aggregated groups, so user rows are not replicated across its eight grouping sets.
    """
    dimensions = ("cohort", "state", "age_decade")
    pre_aggregated = (
        with_columns(
            join_users(profiles, users, "age"),
            age_decade="if(age >= 0, age - age % 10, NULL)",
        )
        .groupBy(*dimensions)
        .agg(
            *named(
                users="count(*)",
                at_risk=f"count_if({scoring.is_at_risk('current_stress_band')})",
                stress=f"sum({exact.to_basis_points('current_stress_score')})",
                priority=f"sum({exact.to_basis_points('intervention_priority')})",
                prioritised="count(intervention_priority)",
            )
        )
    )
    measures = {
        "user_count": "sum(users)",
        "at_risk_users": "sum(at_risk)",
        "avg_current_stress": exact.from_basis_points("sum(stress) / sum(users)"),
        "avg_priority": exact.from_basis_points(
            "try_divide(sum(priority), sum(prioritised))"
        ),
    }
    subtotals = pre_aggregated.cube(*dimensions).agg(
        *named(rolled_up="int(grouping_id())", **measures)
    )
    return subtotals.select("rolled_up", *dimensions, *measures)
