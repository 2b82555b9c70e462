"""Resampling and gap filling for bars with a valid key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.clock import MINUTES_PER_DAY, minutes, slot_minute, slot_start
from barloom.operators.daily import with_trade_date
from barloom.operators.dedup import has_key, latest_bars
from barloom.operators.segments import SegmentPlan
from barloom.schema import SYMBOL_DAY_KEY

WIDTHS_MINUTES = (30, 60, MINUTES_PER_DAY)


def _aggregate_bars(bars: DataFrame, width: Column, *keys: str) -> DataFrame:
    return bars.groupBy(*keys, slot_start("bar_time", width).alias("bucket_start")).agg(
        F.min_by("open_price", "bar_time").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "bar_time").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("bar_count"),
    )


def resample(bars: DataFrame, widths: Sequence[int] = WIDTHS_MINUTES) -> DataFrame:
    """Downsample bars to each width in minutes, with buckets aligned to midnight.

    Buckets never cross a day boundary, so input partitioned by symbol and day needs no shuffle.
    """
    exploded = with_trade_date(bars).withColumn(
        "width_minutes", F.explode(F.lit(sorted(set(widths))))
    )
    resampled = _aggregate_bars(
        exploded, F.col("width_minutes"), "width_minutes", *SYMBOL_DAY_KEY
    )
    return resampled.drop("trade_date")


def resample_landed(
    raw_bars: DataFrame, widths: Sequence[int] = WIDTHS_MINUTES
) -> DataFrame:
    """Deduplicate raw bars to their latest versions and resample, in one shuffle by symbol and day.

    If any day is dense, skewed symbols are partitioned by minute and their partial buckets merged.
    """
    # Each task holds its input bars plus up to one bucket per bar for each width.
    segments = SegmentPlan.plan(raw_bars, within_days=True, row_weight=1 + len(widths))
    is_skewed = segments.is_long() & F.lit(segments.has_dense_days)
    regular = with_trade_date(raw_bars.filter(has_key() & ~is_skewed)).repartition(
        segments.partitions, *SYMBOL_DAY_KEY
    )
    skewed = segments.gather(raw_bars.filter(is_skewed))
    return resample(latest_bars(regular), widths).union(
        resample(latest_bars(skewed), widths)
    )


def fill_gaps(bars: DataFrame, width_minutes: int = 15) -> DataFrame:
    """Return every slot from a symbol's first to last bar of each day, forward-filling the close."""
    minute = slot_minute("bar_time", width_minutes).alias("minute")
    close = F.max_by("close_price", "bar_time").alias("close_price")
    slots = (
        with_trade_date(bars)
        .groupBy(*SYMBOL_DAY_KEY, minute)
        .agg(close, F.sum("volume").alias("volume"))
    )

    next_slot_minute = F.lead("minute").over(
        Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("minute")
    )
    fill_ranges = slots.withColumn(
        "until", F.coalesce(next_slot_minute - width_minutes, "minute")
    )
    grid = fill_ranges.withColumn(
        "step", F.explode(F.sequence("minute", "until", F.lit(width_minutes)))
    )
    is_filled = F.col("step") != F.col("minute")
    return grid.select(
        "symbol",
        (F.col("trade_date").cast("timestamp_ntz") + minutes(F.col("step"))).alias(
            "slot_start"
        ),
        "close_price",
        F.coalesce(F.when(~is_filled, F.col("volume")), F.lit(0)).alias("volume"),
        is_filled.alias("is_filled"),
    )
