"""Per-symbol volume analytics: spike detection, intraday profiles and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.clock import slot_minute
from barloom.operators.daily import daily_volumes, with_trade_date, symbol_day_window
from barloom.schema import SYMBOL_DAY_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def detect_volume_spikes(
    bars: DataFrame, lookback_days: int = 20, factor: int = 3
) -> DataFrame:
    """Return days with over ``factor`` times the median volume of the preceding trading days."""
    lookback = symbol_day_window().rowsBetween(-lookback_days, -1)
    daily = daily_volumes(bars).withColumn(
        "history", F.collect_list("day_volume").over(lookback)
    )
    sorted_volumes = F.sort_array("history")
    lower, upper = (
        F.get(sorted_volumes, idx).cast("decimal(20,0)")
        for idx in ((lookback_days - 1) // 2, lookback_days // 2)
    )
    daily = daily.filter(F.size("history") == lookback_days).withColumn(
        "usual", (lower + upper) / 2
    )
    median_volume = F.col("usual").cast("double")
    return daily.filter(F.col("day_volume") > F.col("usual") * factor).select(
        "symbol",
        "trade_date",
        "day_volume",
        median_volume.alias("usual_volume"),
        (F.col("day_volume") / median_volume).alias("spike_ratio"),
    )


def compute_intraday_profile(bars: DataFrame, width_minutes: int = 15) -> DataFrame:
    """Compute each symbol's volume, volume share and cumulative share by time-of-day slot."""
    slot_volumes = (
        with_trade_date(bars)
        .groupBy(
            *SYMBOL_DAY_KEY, slot_minute("bar_time", width_minutes).alias("minute")
        )
        .agg(F.sum("volume").alias("volume"))
        .groupBy("symbol", "minute")
        .agg(F.sum("volume").alias("slot_volume"), F.count("*").alias("active_days"))
    )
    window = Window.partitionBy("symbol")
    total = F.sum("slot_volume").over(window)
    minute = F.col("minute")
    return slot_volumes.select(
        "symbol",
        F.format_string("%02d:%02d", F.floor(minute / 60), minute % 60).alias(
            "slot_time"
        ),
        "slot_volume",
        "active_days",
        (F.col("slot_volume") / total).alias("volume_share"),
        (F.sum("slot_volume").over(window.orderBy(minute)) / total).alias(
            "cumulative_share"
        ),
    )


def compute_volume_quantiles(bars: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate bar volume ``QUANTILES`` per symbol, with a rank error within ``1 / accuracy``."""
    quantiles = F.percentile_approx("volume", list(QUANTILES.values()), accuracy).alias(
        "quantiles"
    )
    with_volume = bars.filter(F.col("volume").isNotNull())
    symbol_stats = with_volume.groupBy("symbol").agg(
        F.count("*").alias("bar_count"), quantiles
    )
    quantile_cols = [
        F.col("quantiles")[idx].alias(name) for idx, name in enumerate(QUANTILES)
    ]
    return symbol_stats.select("symbol", "bar_count", *quantile_cols)
