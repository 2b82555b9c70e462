"""Approximate statistics for the raw layer, computed from fixed-size mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import day_of, explode_periods
from barloom.operators.daily import trade_date
from barloom.operators.dedup import has_key
from barloom.schema import KEY_COLUMNS

# 2^15 registers give a standard error of about 0.6 percent.
DISTINCT_SKETCH_BITS = 15

# Tracking this many symbols bounds the count error at 3.5 / 8192 of the day's rows.
TRACKED_SYMBOLS = 4_096


def build_daily_sketches(df: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of symbols and bars per trade date."""
    return (
        df.filter(has_key())
        .groupBy(trade_date())
        .agg(
            F.count("*").alias("raw_rows"),
            F.hll_sketch_agg(F.xxhash64("symbol"), DISTINCT_SKETCH_BITS).alias(
                "symbols"
            ),
            F.hll_sketch_agg(F.xxhash64(*KEY_COLUMNS), DISTINCT_SKETCH_BITS).alias(
                "bars"
            ),
        )
    )


def estimate_distinct_counts(
    sketches: DataFrame, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Estimate distinct symbols and bars per period by merging the daily sketches."""
    return (
        sketches.select("*", explode_periods(F.col("trade_date"), grains))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("symbol_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("bar_estimate"),
        )
    )


def find_heavy_hitters(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Return the symbols that account for at least ``share`` of a day's loaded rows.

    The result may include false positives, but none below half of ``share``.
    """
    if share * TRACKED_SYMBOLS < 8:
        raise ValueError(
            f"A share of {share} is too small to tell from the sketch's error."
        )
    num_candidates = F.lit(round(2 / share))
    top_k = F.call_function(
        "approx_top_k", F.col("symbol"), num_candidates, F.lit(TRACKED_SYMBOLS)
    )
    daily_top_k = (
        df.filter(F.col("symbol").isNotNull())
        .groupBy(day_of("loaded_at").alias("load_date"))
        .agg(F.count("*").alias("day_rows"), top_k.alias("frequent"))
    )
    candidates = daily_top_k.select(
        "*", F.inline("frequent").alias("symbol", "row_estimate")
    )
    heavy_hitters = candidates.filter(
        F.col("row_estimate") >= F.col("day_rows") * (0.75 * share)
    )
    return heavy_hitters.select("load_date", "symbol", "day_rows", "row_estimate")
