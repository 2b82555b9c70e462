"""Backtest a trend-following strategy on daily closes, with trading costs and no look-ahead bias."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.analytics.watchlists import join_members
from barloom.functions.prices import price_ratio
from barloom.operators.daily import daily_closes, symbol_day_window
from barloom.sources.watchlists import explode_watchlists
from barloom.workspace import materialize


def compute_account_values(
    bars: DataFrame, lookback_days: int, trade_cost: float
) -> DataFrame:
    """Compute each symbol's account value at every daily close, starting from 1 in cash.

    The signal is long when the close exceeds the one ``lookback_days`` closes earlier. Trades
    execute at the next close, and each buy or sell costs the fraction ``trade_cost`` of the account.
    """
    day_window = symbol_day_window()
    cumulative_window = day_window.rowsBetween(Window.unboundedPreceding, 0)

    def lagged_close(offset: int) -> Column:
        return F.lag("daily_close", offset).over(day_window)

    def lagged_signal(offset: int) -> Column:
        return F.coalesce(
            lagged_close(offset) > lagged_close(offset + lookback_days), F.lit(False)
        )

    is_invested = lagged_signal(1)
    was_invested = lagged_signal(2)
    gross_return = F.when(
        was_invested, price_ratio("daily_close", lagged_close(1))
    ).otherwise(1.0)
    cost_factor = F.when(is_invested != was_invested, 1 - trade_cost).otherwise(1.0)
    strategy_columns = {
        "is_invested": is_invested,
        "growth": gross_return * cost_factor,
    }
    return (
        daily_closes(bars)
        .withColumns(strategy_columns)
        .select(
            "symbol",
            "trade_date",
            "is_invested",
            F.product("growth").over(cumulative_window).alias("strategy_value"),
            price_ratio(
                "daily_close", F.first("daily_close").over(cumulative_window)
            ).alias("hold_value"),
        )
    )


def _forward_fill_market_days(daily_values: DataFrame) -> DataFrame:
    """Forward-fill each symbol over the trading calendar; ``has_bars`` flags the original rows."""
    calendar = sorted(
        day for (day,) in daily_values.select("trade_date").distinct().collect()
    )
    dates = F.lit(calendar).cast("array<date>")
    indexed = daily_values.withColumn(
        "first", F.array_position(dates, F.col("trade_date")).cast("int")
    )
    fill_length = F.lead("first", 1, len(calendar) + 1).over(
        symbol_day_window()
    ) - F.col("first")
    fill_dates = F.posexplode(F.slice(dates, "first", "length")).alias(
        "age", "trade_date"
    )
    filled = (
        indexed.withColumn("length", fill_length)
        .drop("trade_date")
        .select("*", fill_dates)
    )
    return filled.withColumn("has_bars", F.col("age") == 0)


def backtest_watchlists(
    bars: DataFrame,
    watchlists: DataFrame,
    lookback_days: int = 5,
    trade_cost: float = 0.001,
) -> DataFrame:
    """Compute mean strategy and buy-and-hold values per watchlist for each day a member traded.

    Each member is valued as of its latest close, or at 1 before its first close.
    """
    daily_values = _forward_fill_market_days(
        materialize(compute_account_values(bars, lookback_days, trade_cost))
    )
    value_columns = ("strategy_value", "hold_value")
    totals = (
        join_members(explode_watchlists(watchlists), daily_values)
        .groupBy("list_id", "trade_date")
        .agg(
            *[F.sum(name).alias(name) for name in value_columns],
            F.count_if("is_invested").alias("invested_symbols"),
            F.count("*").alias("started"),
            F.bool_or("has_bars").alias("has_bars"),
        )
    )
    totals = totals.withColumn(
        "members", F.max("started").over(Window.partitionBy("list_id"))
    )
    not_started_count = F.col("members") - F.col("started")
    means = [
        ((F.col(name) + not_started_count) / F.col("members")).alias(name)
        for name in value_columns
    ]
    return totals.filter("has_bars").select(
        "list_id", "trade_date", *means, "invested_symbols"
    )
