"""Daily market-wide analytics: top movers, peak time distribution, market index and beta."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators.daily import daily_returns
from barloom.operators.quantiles import compute_daily_quantiles
from barloom.operators.summary import (
    EXTREME_COLUMNS,
    summarize_daily,
    peak_time,
    percent_diff,
)
from barloom.workspace import materialize

MIN_SYMBOLS_PER_DAY = 3


def rank_top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers, top losers and most active symbols by volume.

    The rank filter lets Spark limit each ranking to ``top_n`` rows per task before the shuffle.
    """
    daily_summary = summarize_daily(bars).select(
        "trade_date", "symbol", percent_diff(), "total_volume"
    )
    scores = {
        "gainers": F.col("percent_diff"),
        "losers": -F.col("percent_diff"),
        "active": F.col("total_volume"),
    }
    score_structs = [
        F.struct(
            F.lit(category).alias("board"), score.cast("decimal(21,2)").alias("score")
        )
        for category, score in scores.items()
    ]
    rank_window = Window.partitionBy("trade_date", "board").orderBy(
        F.desc("score"), "symbol"
    )
    return (
        daily_summary.select("*", F.inline(F.array(*score_structs)))
        .filter(F.col("score") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "trade_date", "board", "place", "symbol", "percent_diff", "total_volume"
        )
    )


def count_peak_times(bars: DataFrame) -> DataFrame:
    """Count the daily peaks of all symbols by peak kind, weekday and hour."""
    peaks = [
        F.struct(F.lit(peak).alias("peak_kind"), peak_time(peak).alias("time"))
        for peak in EXTREME_COLUMNS
    ]
    counts = (
        summarize_daily(bars)
        .select(F.inline(F.array(*peaks)))
        .filter(F.col("time").isNotNull())
        .groupBy(
            "peak_kind",
            (F.weekday(F.col("time").cast("date")) + 1).alias("weekday_no"),
            F.hour("time").alias("clock_hour"),
        )
        .agg(F.count("*").alias("peak_count"))
    )
    weekday_total = F.sum("peak_count").over(
        Window.partitionBy("peak_kind", "weekday_no")
    )
    return counts.withColumn("peak_share", F.col("peak_count") / weekday_total)


def compute_market_breadth(returns: DataFrame) -> DataFrame:
    """Compute daily advance/decline counts and the exact median from materialized returns.

    Days with fewer than ``MIN_SYMBOLS_PER_DAY`` returns are excluded.
    """
    daily_return = F.col("daily_return")
    counts = returns.groupBy("trade_date").agg(
        F.count_if(daily_return > 0).alias("risers"),
        F.count_if(daily_return < 0).alias("fallers"),
        F.count_if(daily_return == 0).alias("unchanged"),
    )
    median_bounds = compute_daily_quantiles(
        returns, "trade_date", "daily_return", {"median": Fraction(1, 2)}
    )
    median = ((F.col("median.lower") + F.col("median.upper")) / 2).alias(
        "market_return"
    )
    has_min_symbols = (
        F.col("risers") + F.col("fallers") + F.col("unchanged") >= MIN_SYMBOLS_PER_DAY
    )
    return counts.filter(has_min_symbols).join(
        median_bounds.select("trade_date", median), "trade_date"
    )


def market_index(bars: DataFrame) -> DataFrame:
    """Return daily market breadth with a base-100 index that compounds the median returns."""
    breadth = compute_market_breadth(materialize(daily_returns(bars)))
    # An unpartitioned window is safe here because there is only one row per day.
    growth = F.product(1 + F.col("market_return")).over(Window.orderBy("trade_date"))
    return breadth.withColumn("index_level", growth * 100)


def _variance_unless_constant(column: str) -> Column:
    return F.when(F.min(column) < F.max(column), F.var_pop(column))


def market_beta(bars: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute the beta and correlation of each symbol's daily returns against the market's."""
    returns = materialize(daily_returns(bars))
    # Market returns have one row per day, so they are small enough to broadcast.
    market_returns = F.broadcast(
        compute_market_breadth(returns).select("trade_date", "market_return")
    )
    covariance = F.covar_pop("daily_return", "market_return")
    symbol_variance, market_variance = (
        _variance_unless_constant(name) for name in ("daily_return", "market_return")
    )
    symbol_stats = (
        returns.join(market_returns, "trade_date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("day_count"),
            F.try_divide(covariance, market_variance).alias("beta"),
            F.try_divide(covariance, F.sqrt(symbol_variance * market_variance)).alias(
                "correlation"
            ),
        )
    )
    return symbol_stats.filter(F.col("day_count") >= min_days)
