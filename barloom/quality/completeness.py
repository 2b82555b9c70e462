"""Completeness checks: watchlist coverage, intraday gaps, missing days and symbol aliases."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.clock import minutes, seconds_between, slot_minute, time_literal
from barloom.operators.daily import symbol_day_window, trade_date, filter_trading_days
from barloom.operators.dedup import has_key
from barloom.operators.joins import HotKeys
from barloom.sources.watchlists import explode_watchlists
from barloom.workspace import materialize

# Space, tab and no-break space.
_PADDING = " \t\u00a0"


def _compute_symbol_stats(bars: DataFrame) -> DataFrame:
    distinct_keys = (
        bars.filter(F.col("symbol").isNotNull()).select("symbol", "bar_time").distinct()
    )
    return distinct_keys.groupBy("symbol").agg(
        F.count("bar_time").alias("bar_count"), F.max("bar_time").alias("last_bar_time")
    )


def compute_watchlist_coverage(
    bars: DataFrame, watchlists: DataFrame, as_of: date
) -> DataFrame:
    """Classify watched symbols as missing, stale or fresh (bars since the day before ``as_of``)."""
    watchlist_counts = (
        explode_watchlists(watchlists)
        .groupBy("symbol")
        .agg(F.count("*").alias("list_count"))
    )
    last_bar_time = F.col("last_bar_time")
    cutoff = time_literal(as_of - timedelta(days=1))
    status = (
        F.when(last_bar_time.isNull(), "missing")
        .when(last_bar_time >= cutoff, "fresh")
        .otherwise("stale")
    )
    return watchlist_counts.join(_compute_symbol_stats(bars), "symbol", "left").select(
        "symbol",
        "list_count",
        F.coalesce("bar_count", F.lit(0)).alias("bar_count"),
        last_bar_time,
        status.alias("status"),
    )


def intraday_gaps(bars: DataFrame, interval_minutes: int = 15) -> DataFrame:
    """Find gaps longer than one bar interval for each symbol and day.

    Such gaps cannot fit in one time bucket, so only each bucket's min and max timestamps are kept.
    """
    bucket_bounds = (
        bars.filter(has_key())
        .groupBy(
            "symbol",
            trade_date(),
            slot_minute("bar_time", interval_minutes).alias("slot"),
        )
        .agg(F.min("bar_time").alias("gap_end"), F.max("bar_time").alias("last_time"))
    )
    bucket_window = Window.partitionBy("symbol", "trade_date").orderBy("slot")
    seconds_rounded_up = -seconds_between("gap_end", "gap_start")
    missing_count = F.ceil(seconds_rounded_up / (60 * interval_minutes)) - 1
    return (
        bucket_bounds.withColumn("gap_start", F.lag("last_time").over(bucket_window))
        .filter(F.col("gap_end") > F.col("gap_start") + minutes(interval_minutes))
        .select(
            "symbol",
            "gap_start",
            "gap_end",
            missing_count.cast("int").alias("missing_bars"),
        )
    )


def missing_day_ranges(bars: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between each symbol's first and last bar.

    Ranges are derived from successive days that have data, so missing days are never enumerated.
    """
    symbol_days = bars.filter(has_key()).select("symbol", trade_date()).distinct()
    trading_days = filter_trading_days(
        symbol_days.groupBy("trade_date").agg(F.count("*").alias("symbol_count"))
    )
    date_window = Window.orderBy("trade_date")
    calendar = trading_days.select(
        "trade_date",
        "day_no",
        F.lag("trade_date").over(date_window).alias("day_before"),
        F.lead("trade_date").over(date_window).alias("day_after"),
    )
    # The calendar has only one row per trading day, so it is small enough to broadcast.
    gaps = symbol_days.join(F.broadcast(calendar), "trade_date").select(
        "symbol",
        F.lag("day_after").over(symbol_day_window()).alias("first_missing"),
        F.col("day_before").alias("last_missing"),
        (F.col("day_no") - F.lag("day_no").over(symbol_day_window()) - 1).alias(
            "missing_days"
        ),
    )
    return gaps.filter(F.col("missing_days") > 0)


def normalize_symbol(symbol: Column) -> Column:
    """Trim and uppercase a symbol, independently of the system locale."""
    trimmed = F.btrim(symbol, F.lit(_PADDING))
    return F.upper(F.collate(trimmed, "UNICODE")).cast("string")


def find_symbol_aliases(bars: DataFrame) -> DataFrame:
    """Map symbols that differ only in case or padding to the variant with the most bars."""
    variants = materialize(
        _compute_symbol_stats(bars).select(
            "symbol", normalize_symbol(F.col("symbol")).alias("folded"), "bar_count"
        )
    )
    canonical_symbol = F.min_by(
        "symbol", F.struct(-F.col("bar_count"), "symbol")
    ).alias("main_symbol")
    alias_groups = variants.groupBy("folded").agg(
        canonical_symbol, F.count("*").alias("spellings")
    )
    alias_groups = alias_groups.filter(F.col("spellings") > 1)
    aliases = HotKeys.find(variants, ["folded"]).join(
        variants, alias_groups, spread_by="symbol"
    )
    return aliases.select("symbol", "folded", "main_symbol", "bar_count")
