"""Spend velocity: rolling totals per transaction, over row-based or day-based windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from finstress.cluster.skew import BLOCK_ROWS, join_lookup
from finstress.functions.formulas import with_columns, named, project
from finstress.functions.money import Money, has_high_part, is_extreme_amount
from finstress.operators.history_blocks import BLOCK_WINDOW_SPEC, split_histories
from finstress.operators.staging import (
    AMOUNT,
    IS_CREDIT,
    IS_DATED,
    IS_DEBIT,
    annotate_transactions,
    join_users,
)
from finstress.rules import LONG_WINDOW_SIZE, SHORT_WINDOW_SIZE

# Each transaction's contribution to the rolling totals.
VELOCITY_TERMS = {
    **AMOUNT.each(f"if({IS_DEBIT}, {{}}, 0)").columns("debit"),
    **AMOUNT.each(f"if({IS_CREDIT}, {{}}, 0)").columns("credit"),
    **AMOUNT.each("is_high_risk * {}").columns("risky"),
}
VELOCITY_MEASURES = (
    "rolling_7d_spend",
    "rolling_30d_spend",
    "rolling_30d_income",
    "rolling_7d_txn_count",
    "rolling_30d_high_risk_spend",
    "spend_acceleration_7d",
)


def spend_velocity(
    transactions: DataFrame,
    users: DataFrame,
    block_rows: int = BLOCK_ROWS,
    row_count: int | None = None,
) -> DataFrame:
    """Compute totals over each user's last 7 and 30 transactions. Despite the column names, frames are row-based.

    Transactions are ordered by date (nulls last), then by id. Long histories are processed in blocks of
    about ``block_rows``. The transactions are counted to size the tasks, unless ``row_count`` is provided.
    """
    key_columns = ("transaction_id", "user_id", "transaction_date")
    value_columns = ("category", "amount", "transaction_type")
    blocks = split_histories(
        transactions.select(*key_columns, *value_columns),
        users,
        LONG_WINDOW_SIZE - 1,
        block_rows,
        row_count,
    )
    large_transactions = transactions.filter(has_high_part("amount"))
    has_high_parts, has_extreme_amounts = large_transactions.selectExpr(
        "count(*) > 0", f"count_if({is_extreme_amount('amount')}) > 0"
    ).first()
    with_measures = add_rolling_measures(
        with_columns(annotate_transactions(blocks), **VELOCITY_TERMS),
        BLOCK_WINDOW_SPEC,
        has_high_parts,
        has_extreme_amounts,
    )
    return with_measures.filter("NOT is_lead_in").select(
        *key_columns, "txn_month", *value_columns, "is_high_risk", *VELOCITY_MEASURES
    )


def add_rolling_measures(
    df: DataFrame,
    window_spec: str,
    has_high_parts: bool = True,
    has_extreme_amounts: bool = True,
) -> DataFrame:
    """Add the six measures to a DataFrame with ``VELOCITY_TERMS``, partitioned and ordered by ``window_spec``.

    Spark recomputes a sliding frame for every row, so each total is the difference of two running sums instead.
    An extreme amount would permanently reduce the precision of the high part's running sum, so that part uses a
    sliding frame unless ``has_extreme_amounts`` is false. Disabling either flag is only an optimization.
    """
    cumulative_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    running_sums = {
        f"_sum_{part}": f"sum(coalesce({part}, 0)) {cumulative_window}"
        for part in VELOCITY_TERMS
    }
    running_counts = {
        f"_count_{part}": f"count({part}) {cumulative_window}"
        for part in VELOCITY_TERMS
    }

    def rolling_sum(term: str, size: int, offset: int = 0) -> Money:
        def frame_delta(column: str) -> str:
            end = (
                f"lag({column}, {offset}, 0) OVER ({window_spec})" if offset else column
            )
            return f"{end} - lag({column}, {offset + size}, 0) OVER ({window_spec})"

        cents, high_part = Money.named(term)
        sliding_sum = f"sum({high_part}) OVER ({window_spec} ROWS BETWEEN {offset + size - 1} PRECEDING AND {offset} PRECEDING)"
        return Money(
            f"if({frame_delta(f'_count_{cents}')} > 0, {frame_delta(f'_sum_{cents}')}, NULL)",
            (
                sliding_sum
                if has_extreme_amounts
                else frame_delta(f"_sum_{high_part}") if has_high_parts else "0D"
            ),
        )

    cumulative_df = with_columns(
        df, **running_sums, **running_counts, _place=f"count(*) {cumulative_window}"
    )
    return project(
        cumulative_df,
        *df.columns,
        **_build_measure_exprs(
            rolling_sum, count=f"least(_place, {SHORT_WINDOW_SIZE})"
        ),
    )


def spend_velocity_days(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute totals over the 7 and 30 calendar days ending on each transaction's date, excluding null dates.

    The windows run over one row per user and day, so their size is bounded by the number of days.
    """

    def rolling_sum(term: str, size: int, offset: int = 0) -> Money:
        frame = f"RANGE BETWEEN {offset + size - 1} PRECEDING AND {offset} PRECEDING"
        return Money.named(term).each(
            f"coalesce(sum({{}}) OVER (PARTITION BY user_id ORDER BY day {frame}), 0)"
        )

    user_day_keys = ["user_id", "transaction_date"]
    dated_transactions = transactions.filter(IS_DATED)
    sum_exprs = {name: f"sum({term})" for name, term in VELOCITY_TERMS.items()}
    daily_totals = join_users(
        annotate_transactions(dated_transactions)
        .groupBy(*user_day_keys)
        .agg(*named(**sum_exprs, txn_count="count(*)")),
        users,
    )
    short_window = (
        f"PARTITION BY user_id ORDER BY day RANGE {SHORT_WINDOW_SIZE - 1} PRECEDING"
    )
    measures = _build_measure_exprs(
        rolling_sum, count=f"sum(txn_count) OVER ({short_window})"
    )
    rolling_totals = project(
        with_columns(daily_totals, day="unix_date(transaction_date)"),
        *user_day_keys,
        **measures,
    )
    return join_lookup(dated_transactions, rolling_totals, user_day_keys).select(
        "transaction_id", *user_day_keys, *measures
    )


def _build_measure_exprs(
    rolling_sum: Callable[..., Money], count: str
) -> dict[str, str]:
    """Build the six measure expressions. ``rolling_sum`` sums a term over a frame ending ``offset`` rows or days back."""
    exprs = (
        rolling_sum("debit", SHORT_WINDOW_SIZE).dollars,
        rolling_sum("debit", LONG_WINDOW_SIZE).dollars,
        rolling_sum("credit", LONG_WINDOW_SIZE).dollars,
        count,
        rolling_sum("risky", LONG_WINDOW_SIZE).dollars,
        rolling_sum("debit", SHORT_WINDOW_SIZE)
        .minus(rolling_sum("debit", SHORT_WINDOW_SIZE, offset=SHORT_WINDOW_SIZE))
        .dollars,
    )
    return dict(zip(VELOCITY_MEASURES, exprs))
