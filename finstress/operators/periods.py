"""Merge the stress periods recorded by advisers and match transactions to them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from finstress.cluster.skew import join_lookup
from finstress.functions.formulas import with_columns, named

# Days since the Unix epoch are grouped into pages of 64, so each page is a bigint bitmap with one bit per day.
_PAGE_BITS = 6
_PAGE_OFFSET_MASK = (1 << _PAGE_BITS) - 1


def _filter_valid_periods(periods: DataFrame) -> DataFrame:
    return periods.filter("user_id IS NOT NULL AND start_date <= end_date")


def merge_stress_periods(periods: DataFrame) -> DataFrame:
    """Merge each user's overlapping, nested, duplicate or adjacent periods into disjoint intervals.

    Periods are first reduced to one per user and start date, so window size is bounded by the number of dates.
    """
    intervals = (
        _filter_valid_periods(periods)
        .groupBy("user_id", "start_date")
        .agg(*named(reach="max(end_date)", periods="count(DISTINCT end_date)"))
    )
    window_prefix = (
        "PARTITION BY user_id ORDER BY start_date ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    intervals = with_columns(
        intervals,
        gap=f"datediff(start_date, max(reach) OVER ({window_prefix} 1 PRECEDING))",
    )
    intervals = with_columns(
        intervals, spell=f"count_if(gap > 1) OVER ({window_prefix} CURRENT ROW)"
    )
    agg_exprs = {
        "start_date": "min(start_date)",
        "end_date": "max(reach)",
        "days_covered": "datediff(max(reach), min(start_date)) + 1",
        "periods_merged": "sum(periods)",
    }
    return intervals.groupBy("user_id", "spell").agg(*named(**agg_exprs)).drop("spell")


def tag_stress_periods(transactions: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``in_period``: whether the transaction date falls within one of the user's periods, bounds inclusive.

    Periods are encoded as pages of day bitmaps. Each transaction then looks up exactly one page with an equi-join,
    so there is no range join and no row duplication, however many periods the user has.
    """
    rows = with_columns(
        transactions, _page=f"shiftright(unix_date(transaction_date), {_PAGE_BITS})"
    )
    is_in_period = f"coalesce(getbit(_covered, unix_date(transaction_date) & {_PAGE_OFFSET_MASK}) = 1, false)"
    bitmaps = _build_day_bitmaps(merge_stress_periods(periods), rows)
    return join_lookup(rows, bitmaps, ["user_id", "_page"], "left").select(
        *transactions.columns, *named(in_period=is_in_period)
    )


def _build_day_bitmaps(periods: DataFrame, transactions: DataFrame) -> DataFrame:
    """Build day bitmaps only for pages where the user has transactions, so a period open until 9999 adds no cost."""
    active_pages = transactions.groupBy("user_id").agg(
        *named(_pages="collect_set(_page)")
    )
    periods = with_columns(
        periods.join(active_pages, "user_id"),
        first_day="unix_date(start_date)",
        last_day="unix_date(end_date)",
    )
    is_covered = f"page BETWEEN shiftright(first_day, {_PAGE_BITS}) AND shiftright(last_day, {_PAGE_BITS})"
    pages = with_columns(
        periods, _page=f"explode(filter(_pages, page -> {is_covered}))"
    )
    page_start = f"shiftleft(_page, {_PAGE_BITS})"
    start_mask = f"shiftleft(-1L, greatest(first_day - {page_start}, 0))"
    end_mask = f"shiftrightunsigned(-1L, greatest({page_start} + {_PAGE_OFFSET_MASK} - last_day, 0))"
    return pages.groupBy("user_id", "_page").agg(
        *named(_covered=f"bit_or({start_mask} & {end_mask})")
    )
