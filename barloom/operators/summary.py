"""Mart aggregates: volume, opening and closing rates, percent change, and times of three extremes.

Everything is computed in one aggregation. A metric such as "the earliest time of the largest
volume" is the minimum of a struct that sorts the target bar first. Minima and sums are mergeable,
so hot symbols are partially aggregated before the shuffle, days roll up into longer periods,
streams can update stored summaries incrementally, and tie-breaking does not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import day_of, format_date, interval_label, explode_periods
from barloom.functions.prices import percent_change
from barloom.operators.daily import with_trade_date
from barloom.operators.joins import HotKeys
from barloom.schema import BAR_COLUMNS, SYMBOL_DAY_KEY

DEFAULT_INTERVAL_MINUTES = 15

EXTREME_COLUMNS = ("max_volume", "max_close", "min_close")

MART_COLUMNS = (
    "symbol",
    "total_volume",
    "opening_rate",
    "closing_rate",
    "percent_diff",
    "date",
    "max_volume_time_interval",
    "max_close_time_interval",
    "min_close_time_interval",
)

Keys = Sequence[Column | str]

_MERGE_AGGREGATES = {
    "total_volume": F.sum,
    "first_bar": F.min,
    "last_bar": F.max,
    "max_volume_bar": F.min,
    "max_close_bar": F.min,
    "min_close_bar": F.min,
}

# Summary columns other than the grouping keys and total volume.
SUMMARY_BAR_COLUMNS = tuple(name for name in _MERGE_AGGREGATES if name.endswith("_bar"))


def _rank_struct(sort_key: Column) -> Column:
    return F.when(sort_key.isNotNull(), F.struct(sort_key.alias("rank"), "bar_time"))


def _single_bar_summary() -> dict[str, Column]:
    is_open_null = F.col("open_price").isNull().alias("lacks_open")
    return {
        "total_volume": F.col("volume"),
        "first_bar": F.struct("bar_time", is_open_null, "open_price"),
        "last_bar": F.struct("bar_time", "close_price"),
        # Bitwise NOT reverses the sort order like negation, but cannot overflow.
        "max_volume_bar": _rank_struct(F.bitwise_not("volume")),
        "max_close_bar": _rank_struct(-F.col("close_price")),
        "min_close_bar": _rank_struct(F.col("close_price")),
    }


def summarize(bars: DataFrame, keys: Keys, *extra_aggregates: Column) -> DataFrame:
    """Aggregate bars into one mergeable summary per group, plus any ``extra_aggregates``."""
    inputs = _single_bar_summary()
    aggregates = [
        merge(inputs[name]).alias(name) for name, merge in _MERGE_AGGREGATES.items()
    ]
    return bars.groupBy(*keys).agg(*aggregates, *extra_aggregates)


def merge_summaries(summaries: DataFrame, keys: Keys) -> DataFrame:
    """Combine summaries of disjoint sets of bars."""
    aggregates = [merge(name).alias(name) for name, merge in _MERGE_AGGREGATES.items()]
    return summaries.groupBy(*keys).agg(*aggregates)


def summarize_daily(bars: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one summary per symbol and ``trade_date``."""
    return summarize(with_trade_date(bars), SYMBOL_DAY_KEY, *extra_aggregates)


def peak_time(extreme: str) -> Column:
    """Return the earliest time of one of the ``EXTREME_COLUMNS``, or null if it has no value."""
    return F.col(f"{extreme}_bar.bar_time")


def percent_diff() -> Column:
    """Return the percent change from a summary's opening rate to its closing rate."""
    change = percent_change(
        F.col("first_bar.open_price"), F.col("last_bar.close_price")
    )
    return change.alias("percent_diff")


def mart_columns(interval_minutes: int = DEFAULT_INTERVAL_MINUTES) -> list[Column]:
    """Build the ``MART_COLUMNS`` from a summary. Labels span ``interval_minutes`` on each side."""
    return [
        F.col("symbol"),
        F.col("total_volume"),
        F.col("first_bar.open_price").alias("opening_rate"),
        F.col("last_bar.close_price").alias("closing_rate"),
        percent_diff(),
        format_date("last_bar.bar_time").alias("date"),
        *[
            interval_label(peak_time(extreme), interval_minutes).alias(
                f"{extreme}_time_interval"
            )
            for extreme in EXTREME_COLUMNS
        ],
    ]


def symbol_mart(
    bars: DataFrame, interval_minutes: int = DEFAULT_INTERVAL_MINUTES
) -> DataFrame:
    """Return one mart row per symbol over its full history, dated by its latest bar."""
    return summarize(bars, ["symbol"]).select(*mart_columns(interval_minutes))


def daily_mart(
    bars: DataFrame, interval_minutes: int = DEFAULT_INTERVAL_MINUTES
) -> DataFrame:
    """Return one mart row per symbol and calendar day."""
    return summarize_daily(bars).select(*mart_columns(interval_minutes))


def build_period_mart(
    bars: DataFrame,
    grains: Sequence[str] = ("week", "month", "quarter"),
    interval_minutes: int = DEFAULT_INTERVAL_MINUTES,
) -> DataFrame:
    """Return one mart row per symbol and week, month, quarter or year.

    Bars are aggregated once, into date ranges that cross no period boundary, and then rolled up.
    """
    range_start = F.array_max(
        F.array(*[F.trunc(day_of("bar_time"), grain) for grain in grains])
    )
    range_summaries = summarize(bars, ["symbol", range_start.alias("stretch_start")])
    exploded = range_summaries.select(
        "*", explode_periods(F.col("stretch_start"), grains)
    )
    merged = merge_summaries(exploded, ["grain", "period_start", "symbol"])
    return merged.select("grain", "period_start", *mart_columns(interval_minutes)).drop(
        "date"
    )


def with_symbol_extremes(bars: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Add each symbol's first and last times, rates, and extreme values and times to its bars.

    The metrics are aggregated and joined back; a window would put a whole symbol into one task.
    """
    extremes = summarize(bars, ["symbol"]).select(
        "symbol",
        F.col("first_bar.bar_time").alias("first_time"),
        F.col("last_bar.bar_time").alias("last_time"),
        F.col("first_bar.open_price").alias("opening_rate"),
        F.col("last_bar.close_price").alias("closing_rate"),
        F.bitwise_not("max_volume_bar.rank").alias("max_volume"),
        peak_time("max_volume").alias("max_volume_time"),
        (-F.col("max_close_bar.rank")).alias("max_close"),
        peak_time("max_close").alias("max_close_time"),
        F.col("min_close_bar.rank").alias("min_close"),
        peak_time("min_close").alias("min_close_time"),
    )
    hot_keys = hot_keys or HotKeys.find(bars, ["symbol"])
    return hot_keys.join(
        bars.select(*BAR_COLUMNS), extremes, spread_by=F.struct(*BAR_COLUMNS)
    )
