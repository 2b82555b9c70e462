"""Mart views for dashboards and search. The as-of date is always passed explicitly."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import time_literal, within_days
from barloom.operators.dedup import deduplicate_bars
from barloom.operators.ordering import with_sort_position
from barloom.operators.summary import DEFAULT_INTERVAL_MINUTES, daily_mart, symbol_mart

DEFAULT_SORT_ORDER = ("-date", "-total_volume")


def build_past_day_mart(
    df: DataFrame,
    as_of: date,
    days_back: int = 1,
    interval_minutes: int = DEFAULT_INTERVAL_MINUTES,
) -> DataFrame:
    """Build the symbol mart for one past day, from midnight to the next midnight inclusive."""
    day = as_of - timedelta(days=days_back)
    day_filter = F.col("bar_time").between(
        time_literal(day), time_literal(day + timedelta(days=1))
    )
    return symbol_mart(deduplicate_bars(df.filter(day_filter)), interval_minutes)


def build_recent_days_mart(
    df: DataFrame,
    as_of: date,
    days: int = 5,
    sort_by: Sequence[str] = DEFAULT_SORT_ORDER,
    interval_minutes: int = DEFAULT_INTERVAL_MINUTES,
) -> DataFrame:
    """Build the daily mart for the ``days`` before ``as_of``, numbered by ``sort_position``.

    A leading minus in ``sort_by`` means descending. Nulls sort last; symbol and date break ties.
    """
    is_recent = within_days(
        "bar_time", as_of - timedelta(days=days), as_of - timedelta(days=1)
    )
    sort_cols = [
        F.desc_nulls_last(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
        for name in (*sort_by, "symbol", "date")
    ]
    bars_df = deduplicate_bars(df.filter(is_recent))
    return with_sort_position(daily_mart(bars_df, interval_minutes), sort_cols)


def count_rows_per_date(mart_df: DataFrame) -> DataFrame:
    """Count a daily mart's rows (one per symbol) for each date."""
    return mart_df.groupBy("date").agg(F.count("*").alias("mart_rows"))
