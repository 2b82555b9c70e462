"""Maximum drawdown per symbol.

A drawdown starts either within its own time block or at the high of an earlier block, in which
case it ends at its block's low. Blocks can therefore be aggregated independently, and only one
summary row per block is compared across the full history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.prices import from_ticks, ratio_sort_key, to_ticks
from barloom.operators.daily import with_trade_date
from barloom.operators.segments import SegmentPlan
from barloom.schema import SYMBOL_DAY_KEY
from barloom.workspace import materialize

_BLOCK_KEYS = [*SYMBOL_DAY_KEY, "block"]


def _drawdown_struct(peak: Column, trough: Column) -> Column:
    """Build a struct that sorts the largest drawdown first, breaking ties by earliest time."""
    return F.struct(
        ratio_sort_key(trough["ticks"], -peak["depth"]).alias("remainder"),
        trough["bar_time"].alias("trough_time"),
        peak["bar_time"].alias("peak_time"),
        trough["ticks"].alias("trough_ticks"),
        (-peak["depth"]).alias("peak_ticks"),
    )


def _block_summaries(bars: DataFrame) -> DataFrame:
    """Aggregate each block into its high, low, maximum drawdown and bars at its running high.

    Only a bar at the running high can be the first to regain a peak, whichever block the peak is in.
    """
    # Negate the price so the minimum struct is the highest close, with ties going to the earliest.
    peak_sort_key = F.struct((-F.col("ticks")).alias("depth"), "bar_time")
    price_point = F.struct("ticks", "bar_time")
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("bar_time")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        bars.withColumn("peak", F.min(peak_sort_key).over(cumulative_window))
        .groupBy(*_BLOCK_KEYS)
        .agg(
            F.min("peak").alias("high"),
            F.min(price_point).alias("low"),
            F.min(_drawdown_struct(F.col("peak"), price_point)).alias("fall"),
            F.collect_list(
                F.when(F.col("ticks") == -F.col("peak.depth"), price_point)
            ).alias("crests"),
        )
    )


def _find_recovery_blocks(blocks: DataFrame, trough_block: Column) -> DataFrame:
    """Return each symbol's maximum drawdown, with one row per candidate recovery block.

    The candidates are the trough's block and the first later block that reaches the peak, if any.
    """
    symbol_window = Window.partitionBy("symbol")
    preceding_window = symbol_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block = F.col("block")
    prior_high = F.col("record")
    cross_block_drawdown = F.when(
        F.col("low.ticks") < -prior_high["depth"],
        _drawdown_struct(prior_high, F.col("low")),
    )
    reaches_peak = (block > trough_block) & (
        -F.col("high.depth") >= F.col("peak_ticks")
    )
    return (
        blocks.withColumn("record", F.min("high").over(preceding_window))
        .withColumn(
            "deepest", F.min(F.least("fall", cross_block_drawdown)).over(symbol_window)
        )
        .select(*_BLOCK_KEYS, "high", "deepest.*")
        .withColumn(
            "recovery_block", F.min(F.when(reaches_peak, block)).over(symbol_window)
        )
        .filter((block == trough_block) | (block == F.col("recovery_block")))
    )


def max_drawdown(bars: DataFrame, segments: SegmentPlan | None = None) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery time."""
    segments = segments or SegmentPlan.plan(bars)
    derived_columns = {
        "ticks": to_ticks("close_price"),
        "block": segments.block_of(bars),
    }
    blocks = materialize(
        _block_summaries(with_trade_date(bars).withColumns(derived_columns))
    )
    blocks_by_symbol = blocks.drop("crests").repartition(segments.partitions, "symbol")
    running_highs = blocks.select(*_BLOCK_KEYS, "crests").repartition(
        segments.partitions, *_BLOCK_KEYS
    )

    def is_recovery(point: Column) -> Column:
        return (point["bar_time"] > F.col("trough_time")) & (
            point["ticks"] >= F.col("peak_ticks")
        )

    drawdowns = (
        _find_recovery_blocks(blocks_by_symbol, segments.block("trough_time"))
        .join(running_highs, _BLOCK_KEYS)
        .groupBy("symbol", "peak_time", "peak_ticks", "trough_time", "trough_ticks")
        .agg(
            F.min(F.array_min(F.filter("crests", is_recovery)["bar_time"])).alias(
                "recovery_time"
            )
        )
    )
    peak = F.col("peak_ticks")
    trough = F.col("trough_ticks")
    detail_columns = {
        "peak_time": F.col("peak_time"),
        "peak_close": from_ticks(peak),
        "trough_time": F.col("trough_time"),
        "trough_close": from_ticks(trough),
        "recovery_time": F.col("recovery_time"),
    }
    return drawdowns.select(
        "symbol",
        ((peak - trough) / peak).alias("drawdown"),
        *[
            F.when(trough < peak, value).alias(name)
            for name, value in detail_columns.items()
        ],
    )
