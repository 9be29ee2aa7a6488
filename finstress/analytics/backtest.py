"""Backtest the exported intervention list by reconstructing which users it would have selected at each month end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array

from finstress.analytics.histories import build_profile_history
from finstress.cluster.ranking import get_top_rows_per_group
from finstress.cluster.scratch import ScratchSpace, checkpoint
from finstress.functions.formulas import with_columns, named, project
from finstress.operators.scores import NEXT_ACTIVE_MONTH, score_transactions
from finstress.operators.signals import USER_WINDOW_SPEC
from finstress.operators.worklists import EXPORT_USER_LIMIT, priority_sort_order


def backtest_interventions(
    transactions: DataFrame, users: DataFrame, count: int = EXPORT_USER_LIMIT
) -> DataFrame:
    """Return monthly counts of listed users: total, newly listed, dormant, and stressed in the following month.

    Users are ranked by their latest profile as of each month. Labels are computed in the scoring scan, each task takes
    a local top-N per month before the shuffle, and only the distinct months (bounded by the date range) are collected.
    """
    scores = score_transactions(
        transactions, users, is_stressed="bool_or(is_stress_period)"
    )
    with ScratchSpace(transactions.sparkSession, "backtest") as scratch:
        profile_history = scratch.keep(
            project(
                build_profile_history(scores, "is_stressed"),
                *("user_id", "txn_month", "intervention_priority"),
                until=NEXT_ACTIVE_MONTH,
                stressed_then=f"lead(is_stressed) OVER ({USER_WINDOW_SPEC})",
            )
        )
        months = profile_history.agg(sort_array(collect_set("txn_month"))).scalar()
        start = "array_position(months, txn_month)"
        end = "coalesce(array_position(months, until) - 1, size(months))"
        snapshots = with_columns(
            profile_history.withColumn("months", months),
            month_number=f"explode(sequence({start}, {end}))",
        )
        snapshots = with_columns(
            snapshots, list_month="months[int(month_number - 1)]"
        ).drop("months")
        snapshots = with_columns(
            snapshots,
            stressed_next="until = add_months(list_month, 1) AND stressed_then",
        )

        listed_users = with_columns(
            get_top_rows_per_group(
                snapshots, ["list_month"], priority_sort_order(), count, "place"
            ),
            listed_before="lag(month_number) OVER (PARTITION BY user_id ORDER BY month_number) <=> month_number - 1",
        )
        list_aggs = {
            "listed_users": "count(*)",
            "newly_listed": "count_if(NOT listed_before)",
            "listed_dormant": "count_if(txn_month < list_month)",
            "cutoff_priority": "max_by(intervention_priority, place)",
        }
        list_stats = listed_users.groupBy("list_month").agg(
            *named(**list_aggs, listed_stressed_next="count_if(stressed_next)")
        )
        population_stats = snapshots.groupBy("list_month").agg(
            *named(
                known_users="count(*)", known_stressed_next="count_if(stressed_next)"
            )
        )
        return checkpoint(
            project(
                population_stats.join(list_stats, "list_month"),
                *(
                    "list_month",
                    "known_users",
                    *list_aggs,
                    "known_stressed_next",
                    "listed_stressed_next",
                ),
                lift="try_divide(listed_stressed_next / listed_users, known_stressed_next / known_users)",
            )
        )
