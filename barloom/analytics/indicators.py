"""Technical indicators over bars with a valid key and a positive close."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.prices import TICKS_PER_UNIT, to_ticks
from barloom.functions.series import exponential_average, build_symbol_table
from barloom.operators.daily import daily_closes, symbol_day_window
from barloom.operators.segments import SEGMENT_KEY, SegmentPlan, segment_window
from barloom.schema import KEY_COLUMNS

# This weight stays below double precision even if prices have since fallen by a factor of 1e9.
_NEGLIGIBLE_WEIGHT = 1e-30


def find_crossovers(
    bars: DataFrame, fast_days: int = 5, slow_days: int = 20
) -> DataFrame:
    """Find days when the fast moving average of daily closes starts or stops exceeding the slow one."""
    day_window = symbol_day_window()
    ticks = to_ticks("daily_close")
    rolling_sums = daily_closes(bars).select(
        "symbol",
        "trade_date",
        F.row_number().over(day_window).alias("day_no"),
        F.sum(ticks).over(day_window.rowsBetween(1 - fast_days, 0)).alias("fast"),
        F.sum(ticks).over(day_window.rowsBetween(1 - slow_days, 0)).alias("slow"),
    )
    is_above = F.col("fast") * slow_days > F.col("slow") * fast_days
    flagged = rolling_sums.withColumn(
        "has_turned", is_above != F.lag(is_above).over(day_window)
    )
    return flagged.filter(F.col("has_turned") & (F.col("day_no") > slow_days)).select(
        "symbol",
        "trade_date",
        F.when(is_above, "up").otherwise("down").alias("direction"),
        (F.col("fast") / (fast_days * TICKS_PER_UNIT)).alias("fast_mean"),
        (F.col("slow") / (slow_days * TICKS_PER_UNIT)).alias("slow_mean"),
    )


def compute_price_bands(
    bars: DataFrame,
    segments: SegmentPlan | None = None,
    length: int = 20,
    deviations: float = 2.0,
) -> DataFrame:
    """Compute Bollinger Bands: the mean of ``length`` closes +/- ``deviations`` standard deviations."""
    segments = segments or SegmentPlan.plan(bars)
    segmented = segments.cut(
        bars.select(*KEY_COLUMNS, "close_price"), lead_in=length - 1
    )
    segmented = segmented.withColumn("ticks", to_ticks("close_price").cast("double"))
    rolling_window = segment_window().rowsBetween(1 - length, 0)
    bands = segmented.withColumns(
        {
            "seen": F.row_number().over(segment_window()),
            "middle_band": F.avg("ticks").over(rolling_window) / TICKS_PER_UNIT,
            "reach": F.stddev_pop("ticks").over(rolling_window)
            * deviations
            / TICKS_PER_UNIT,
        }
    )
    return bands.filter(~F.col("is_lead_in") & (F.col("seen") >= length)).select(
        *KEY_COLUMNS,
        "close_price",
        "middle_band",
        (F.col("middle_band") + F.col("reach")).alias("upper_band"),
        (F.col("middle_band") - F.col("reach")).alias("lower_band"),
    )


def _warmup_length(span: int) -> int:
    """Return the number of bars after which an EMA's initial value has negligible weight."""
    return math.ceil(-math.log(_NEGLIGIBLE_WEIGHT) * (span + 1) / 2)


def exponential_averages(
    bars: DataFrame,
    segments: SegmentPlan | None = None,
    fast_span: int = 12,
    slow_span: int = 26,
    signal_span: int = 9,
) -> DataFrame:
    """Compute fast and slow EMAs of the close, and an EMA of their ratio as the signal line.

    Each segment of a long history includes enough warm-up bars that the contribution of any
    earlier data is below double precision.
    """

    def compute_emas(group: pa.Table) -> pa.Table:
        group = group.sort_by("bar_time")
        closes = group["close"].to_numpy()
        fast_ema = exponential_average(closes, 2 / (fast_span + 1))
        slow_ema = exponential_average(closes, 2 / (slow_span + 1))
        signal = exponential_average(fast_ema / slow_ema, 2 / (signal_span + 1))
        result = build_symbol_table(
            group,
            bar_time=group["bar_time"],
            fast_average=fast_ema,
            slow_average=slow_ema,
            trend_signal=signal,
        )
        return result.filter(~group["is_lead_in"].to_numpy())

    segments = segments or SegmentPlan.plan(bars)
    closes = bars.select(
        *KEY_COLUMNS, F.col("close_price").cast("double").alias("close")
    )
    segmented = segments.cut(
        closes,
        lead_in=_warmup_length(max(fast_span, slow_span)) + _warmup_length(signal_span),
    )
    return segmented.groupBy(*SEGMENT_KEY).applyInArrow(
        compute_emas,
        "symbol string, bar_time timestamp_ntz, "
        "fast_average double, slow_average double, trend_signal double",
    )


def relative_strength(bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute the smoothed gain, loss and relative strength index (RSI, 0-100) per symbol and day."""

    def apply_wilder_smoothing(values: np.ndarray) -> np.ndarray:
        seeded = np.append(values[:period].sum() / period, values[period:])
        return exponential_average(seeded, 1 / period) / TICKS_PER_UNIT

    def compute_average_gain_loss(group: pa.Table) -> pa.Table:
        group = group.sort_by("trade_date")
        changes = np.diff(group["ticks"].to_numpy())
        dates = group["trade_date"][period:]
        return build_symbol_table(
            group,
            trade_date=dates,
            average_gain=apply_wilder_smoothing(np.maximum(changes, 0))[: len(dates)],
            average_loss=apply_wilder_smoothing(np.maximum(-changes, 0))[: len(dates)],
        )

    ticks = to_ticks("daily_close").alias("ticks")
    closes = daily_closes(bars).select("symbol", "trade_date", ticks)
    smoothed = closes.groupBy("symbol").applyInArrow(
        compute_average_gain_loss,
        "symbol string, trade_date date, average_gain double, average_loss double",
    )
    gain = F.col("average_gain")
    loss = F.col("average_loss")
    return smoothed.withColumn("strength", F.try_divide(gain, gain + loss) * 100)
