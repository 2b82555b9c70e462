"""Daily aggregates. Each symbol has at most one row per day, so per-symbol windows stay small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.clock import day_of
from barloom.functions.prices import price_ratio
from barloom.schema import SYMBOL_DAY_KEY


def trade_date() -> Column:
    """Return the calendar date of ``bar_time``, aliased as ``trade_date``."""
    return day_of("bar_time").alias("trade_date")


def with_trade_date(bars: DataFrame) -> DataFrame:
    """Add ``trade_date`` if missing. Reusing an existing column preserves partitioning on it."""
    return bars if "trade_date" in bars.columns else bars.select("*", trade_date())


def symbol_day_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def daily_closes(bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``daily_close`` and any ``extra_aggs`` for each symbol and day."""
    close = F.max_by("close_price", "bar_time").alias("daily_close")
    return with_trade_date(bars).groupBy(*SYMBOL_DAY_KEY).agg(close, *extra_aggs)


def daily_volumes(bars: DataFrame) -> DataFrame:
    """Compute the total ``day_volume`` for each symbol and day."""
    return (
        with_trade_date(bars)
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(F.sum("volume").alias("day_volume"))
    )


def daily_changes(bars: DataFrame) -> DataFrame:
    """Compute the close, close-to-close return and overnight gap for each symbol and day."""
    daily_prices = daily_closes(
        bars, F.min_by("open_price", "bar_time").alias("daily_open")
    )
    previous_close = F.lag("daily_close").over(symbol_day_window())
    overnight_gap = F.when(
        F.col("daily_open") > 0, price_ratio("daily_open", previous_close) - 1
    )
    return daily_prices.select(
        "symbol",
        "trade_date",
        "daily_close",
        F.lag("trade_date").over(symbol_day_window()).alias("previous_date"),
        (price_ratio("daily_close", previous_close) - 1).alias("daily_return"),
        overnight_gap.alias("overnight_gap"),
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Return ``(symbol, trade_date, daily_return)``, excluding each symbol's first day."""
    changes = daily_changes(bars).filter(F.col("daily_return").isNotNull())
    return changes.select("symbol", "trade_date", "daily_return")


def collect_return_series(returns: DataFrame, min_days: int) -> DataFrame:
    """Collect date-ordered ``days`` (since the Unix epoch) and ``returns`` arrays per symbol.

    Symbols with fewer than ``min_days`` returns are dropped.
    """
    point = F.struct(F.unix_date("trade_date").alias("day"), "daily_return")
    series = returns.groupBy("symbol").agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )
    return series.filter(F.size("points") >= min_days).select(
        "symbol",
        F.col("points.day").alias("days"),
        F.col("points.daily_return").alias("returns"),
    )


def filter_trading_days(day_counts: DataFrame) -> DataFrame:
    """Keep days whose ``symbol_count`` is at least half the maximum, numbered as ``day_no``.

    The input has one row per ``trade_date``, so an unpartitioned window is safe.
    """
    max_symbol_count = F.max("symbol_count").over(Window.partitionBy())
    days = day_counts.withColumn(
        "is_open", F.col("symbol_count") * 2 >= max_symbol_count
    )
    days = days.filter("is_open").drop("is_open")
    return days.withColumn("day_no", F.row_number().over(Window.orderBy("trade_date")))
