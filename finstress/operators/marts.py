"""The three marts: cohort health, user risk profiles and platform KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from finstress import rules
from finstress.functions import exact, scoring
from finstress.functions.formulas import with_columns, named, project
from finstress.operators.scores import IS_AT_RISK, SCORE_POINTS

COHORT_MONTH = ("cohort", "txn_month")
BAND_COUNTS = {band: f"{band.lower()}_count" for band in rules.BANDS}

PROFILE_COMPONENTS = tuple(f"score_{name}" for name in rules.COMPONENTS[:5])
_LATEST_MONTH_COLUMNS = (
    "stress_score_delta",
    "rolling_3m_avg_stress",
    "monthly_income",
    "monthly_spend",
    "spend_to_income_ratio",
    "income_cv",
    "payday_loan_count",
    *PROFILE_COMPONENTS,
)

# The only score columns that the three marts read.
SCORE_INPUTS = (
    "user_id",
    *COHORT_MONTH,
    "state",
    "behavioral_stress_score",
    "stress_band",
    *_LATEST_MONTH_COLUMNS,
)

# Additive integer aggregates, so histograms can be merged or subtracted without rereading the score rows.
_HISTOGRAM_AGGREGATES = {
    "user_months": "count(*)",
    "ratio_points": f"sum({exact.to_basis_points('spend_to_income_ratio')})",
    "ratio_months": "count(spend_to_income_ratio)",
    "cv_points": f"sum({exact.to_basis_points('income_cv')})",
    "cv_months": "count(income_cv)",
    "payday_months": "count_if(payday_loan_count > 0)",
    "payday_loans": "sum(payday_loan_count)",
}
# Group extreme ratios separately: summing one with the rest would lose precision that subtraction cannot restore.
_OUTLIERS = {
    f"vast_{name}": f"if(abs({name}) >= 1e8, {name}, NULL)"
    for name in ("spend_to_income_ratio", "income_cv")
}
_HISTOGRAM_KEY = (*COHORT_MONTH, "points", "stress_band", *_OUTLIERS)
_HISTOGRAM_INPUT_COLUMNS = (
    "behavioral_stress_score",
    "stress_band",
    "spend_to_income_ratio",
    "income_cv",
    "payday_loan_count",
)


def build_score_histogram(scores: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate score rows by cohort, month, distinct score and any extra grouping keys.

    Scores have four decimals, so a cohort-month of a billion users reduces to about ten thousand rows before
    the shuffle, and its percentiles can still be computed exactly.
    """
    return (
        with_columns(scores, points=SCORE_POINTS, **_OUTLIERS)
        .groupBy(*_HISTOGRAM_KEY, *extra_keys)
        .agg(*named(**_HISTOGRAM_AGGREGATES))
    )


def adjust_histogram(
    histogram: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Incrementally update a histogram with added and removed score rows.

    Most months of a rescored user are in both inputs and cancel out first, with no shuffle if both are partitioned by user.
    """
    # Spark preserves a table's bucketing through a union only if the bucket column is aliased.
    columns = (*COHORT_MONTH, *_HISTOGRAM_INPUT_COLUMNS)
    new = project(added, *columns, _user="user_id", _times="1")
    old = project(removed, *columns, _user="user_id", _times="-1")
    changed = (
        new.unionByName(old)
        .groupBy("_user", *columns)
        .agg(*named(_times="sum(_times)"))
        .filter("_times <> 0")
    )
    deltas = with_columns(
        build_score_histogram(changed, "_times"),
        **{name: f"_times * {name}" for name in _HISTOGRAM_AGGREGATES},
    )
    return (
        histogram.unionByName(deltas.drop("_times"))
        .groupBy(*_HISTOGRAM_KEY)
        .agg(*named(**{name: f"sum({name})" for name in _HISTOGRAM_AGGREGATES}))
        .filter("user_months > 0")
    )


def cohort_health(scores: DataFrame) -> DataFrame:
    """Compute the score distribution, band counts and at-risk share per cohort and month."""
    return cohort_health_from_histogram(build_score_histogram(scores))


def cohort_health_from_histogram(histogram: DataFrame) -> DataFrame:
    """Compute cohort health from a histogram, without rereading the score rows."""
    window_prefix = "PARTITION BY cohort, txn_month ORDER BY points ROWS BETWEEN UNBOUNDED PRECEDING AND"
    unbounded_window = f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    cumulative_histogram = with_columns(
        histogram,
        _through=f"sum(user_months) OVER ({window_prefix} CURRENT ROW)",
        _size=f"sum(user_months) {unbounded_window}",
        _sum=f"sum(points * user_months) {unbounded_window}",
        _reach=f"1 + max(abs(points)) {unbounded_window}",
    )
    weighted_square = exact.product("points", "points", "user_months")
    cohort_stats = cumulative_histogram.groupBy(*COHORT_MONTH).agg(
        *named(
            active_users="sum(user_months)",
            _total="sum(points * user_months)",
            _squares=f"if(count({weighted_square}) = count(*), try_sum({weighted_square}), NULL)",
            _scatter="max(_reach) * sqrt(sum(user_months * pow((points - _sum / _size) / _reach, 2)))",
            stress_p50=_percentile(50),
            stress_p90=_percentile(90),
            **{
                name: _count_user_months_if(f"stress_band = '{band}'")
                for band, name in BAND_COUNTS.items()
            },
            pct_at_risk=exact.percentage(
                _count_user_months_if(IS_AT_RISK), "sum(user_months)"
            ),
            avg_spend_to_income=exact.mean("sum(ratio_points)", "sum(ratio_months)"),
            avg_income_cv=exact.mean("sum(cv_points)", "sum(cv_months)"),
            pct_using_payday_loans=exact.percentage(
                "sum(payday_months)", "sum(user_months)"
            ),
        )
    )
    cohort_window = "OVER (PARTITION BY cohort ORDER BY txn_month NULLS LAST)"
    cohort_stats = with_columns(
        cohort_stats,
        _deviation="try_divide(_scatter, sqrt(active_users - 1))",
        _months=f"least(3, row_number() {cohort_window})",
        **{
            f"_total_{offset}": f"lag(_total, {offset}, 0) {cohort_window}"
            for offset in range(3)
        },
        **{
            f"_users_{offset}": f"lag(active_users, {offset}, 1) {cohort_window}"
            for offset in range(3)
        },
    )
    variance_numerator = f"try_subtract({exact.product('_squares', 'active_users')}, {exact.product('_total', '_total')})"
    stddev = exact.round_sqrt(
        "_deviation", [variance_numerator], ["active_users", "active_users - 1"]
    )
    # Sum the three unrounded monthly means over a common denominator.
    user_counts = ["_users_0", "_users_1", "_users_2"]
    terms = [
        exact.product(
            f"_total_{offset}", user_counts[offset - 1], user_counts[offset - 2]
        )
        for offset in range(3)
    ]
    doubled_numerator = exact.product(
        "2", "abs(try_add(try_add({}, {}), {}))".format(*terms)
    )
    cohort_stats = with_columns(
        cohort_stats,
        _rolling="(_total_0 / _users_0 + _total_1 / _users_1 + _total_2 / _users_2) / _months",
    )
    rolling_points = exact.round_half_up(
        "abs(_rolling)",
        lambda doubled_midpoint: f"{doubled_numerator} >= {exact.product(doubled_midpoint, '_months', *user_counts)}",
    )
    rolling_mean = exact.from_basis_points(f"signum(_rolling) * {rolling_points}")
    return cohort_stats.select(
        *COHORT_MONTH,
        "active_users",
        *named(
            avg_stress_score=exact.mean("_total", "active_users"),
            stress_score_stddev=exact.from_basis_points(stddev),
        ),
        "stress_p50",
        "stress_p90",
        *BAND_COUNTS.values(),
        "pct_at_risk",
        "avg_spend_to_income",
        "avg_income_cv",
        "pct_using_payday_loans",
        *named(rolling_3m_avg_stress=rolling_mean),
    )


def _count_user_months_if(condition: str) -> str:
    return f"coalesce(sum(if({condition}, user_months, 0)), 0)"


def _percentile(percent: int) -> str:
    """Build an aggregate expression for a linearly interpolated percentile over a cumulative histogram."""
    scaled_rank = f"({percent} * (_size - 1))"
    lower, upper = (
        f"min(if(_through > ({scaled_rank} + {offset}) div 100, points, NULL))"
        for offset in (0, 99)
    )
    return exact.mean(
        f"100 * {lower} + max({scaled_rank} % 100) * ({upper} - {lower})", "100"
    )


def latest_value_expr(column: str) -> str:
    """Build an aggregate expression for a user's latest monthly value. The undated row is used only if it is the sole row."""
    return f"max_by({column}, coalesce(unix_date(txn_month), {-(2**31)}))"


def user_risk_profile(scores: DataFrame) -> DataFrame:
    """Build each user's profile: latest month, lifetime statistics and intervention priority.

    Latest and lifetime values come from one aggregation, which needs no shuffle after the scoring windows.
    """
    lifetime_aggregates = {
        "active_months": "count(txn_month)",
        "lifetime_avg_stress": exact.average("behavioral_stress_score"),
        "peak_stress_score": "max(behavioral_stress_score)",
        "high_stress_months": f"count_if({IS_AT_RISK})",
        "total_payday_loans": "sum(payday_loan_count)",
        "avg_spend_to_income": exact.average("spend_to_income_ratio"),
    }
    profiles = scores.groupBy("user_id", "cohort", "state").agg(
        *named(
            latest_month="max(txn_month)",
            current_stress_score=latest_value_expr("behavioral_stress_score"),
            current_stress_band=scoring.stress_band(
                latest_value_expr("behavioral_stress_score")
            ),
            **{name: latest_value_expr(name) for name in _LATEST_MONTH_COLUMNS},
            **lifetime_aggregates,
        )
    )
    return with_columns(profiles, **scoring.PRIORITY_MEASURES)


def kpi_summary(scores: DataFrame) -> DataFrame:
    """Return one row of platform KPIs. Alerts count user-months over all history, not users."""
    per_user = scores.groupBy("user_id").agg(
        *named(
            **_HISTOGRAM_AGGREGATES,
            total_points=f"sum({SCORE_POINTS})",
            **{
                BAND_COUNTS[band]: f"count_if(stress_band = '{band}')"
                for band in rules.AT_RISK_BANDS
            },
        )
    )
    return _aggregate_kpis(with_columns(per_user, users="1"))


def kpi_summary_from_histogram(histogram: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the KPIs from a histogram, without rereading the score rows. Profiles only supply the user count."""
    partial_aggregates = with_columns(
        histogram,
        total_points="points * user_months",
        **{
            BAND_COUNTS[band]: f"if(stress_band = '{band}', user_months, 0)"
            for band in rules.AT_RISK_BANDS
        },
    )
    return _aggregate_kpis(
        partial_aggregates.unionByName(
            profiles.agg(*named(users="count(*)")), allowMissingColumns=True
        )
    )


def _aggregate_kpis(partial_aggregates: DataFrame) -> DataFrame:
    return partial_aggregates.agg(
        *named(
            total_users="coalesce(sum(users), 0)",
            total_user_months="coalesce(sum(user_months), 0)",
            platform_avg_stress=exact.mean("sum(total_points)", "sum(user_months)"),
            critical_alerts="coalesce(sum(critical_count), 0)",
            high_alerts="coalesce(sum(high_count), 0)",
            platform_pct_at_risk=exact.percentage(
                "sum(critical_count + high_count)", "sum(user_months)"
            ),
            avg_spend_to_income=exact.mean("sum(ratio_points)", "sum(ratio_months)"),
            avg_income_instability=exact.mean("sum(cv_points)", "sum(cv_months)"),
            total_payday_loan_events="sum(payday_loans)",
        )
    )


MARTS = {
    "cohort_health": cohort_health,
    "user_risk_profile": user_risk_profile,
    "kpi_summary": kpi_summary,
}
