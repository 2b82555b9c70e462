"""Intraday and trailing 24-hour metrics over bars with a valid key and a positive close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import MINUTES_PER_DAY, minutes
from barloom.functions.prices import TICKS_PER_UNIT, to_ticks
from barloom.operators.daily import with_trade_date
from barloom.operators.ordering import AggregateSpec, with_running_aggregates
from barloom.operators.segments import SegmentPlan
from barloom.schema import KEY_COLUMNS, SYMBOL_DAY_KEY

TAIL_QUANTILES = {"p01": 0.01, "p05": 0.05, "p95": 0.95, "p99": 0.99}


def running_vwap(bars: DataFrame, segments: SegmentPlan | None = None) -> DataFrame:
    """Compute the day's cumulative positive volume and volume-weighted average close at each bar."""
    segments = segments or SegmentPlan.plan(bars)
    ticks = to_ticks("close_price").cast("double")
    weight = F.greatest("volume", F.lit(0))
    aggregates = {
        "running_volume": (F.sum, weight),
        "turnover": (F.sum, ticks * weight),
        "lowest": (F.min, ticks),
        "highest": (F.max, ticks),
    }
    totals = segments.with_running_by_day(bars, aggregates)
    # Clamp so that rounding error cannot push the average outside the range of its closes.
    clamped_mean = F.least(
        "highest", F.greatest("lowest", F.try_divide("turnover", "running_volume"))
    )
    vwap = F.when(F.col("running_volume") > 0, clamped_mean / TICKS_PER_UNIT)
    return totals.select(*KEY_COLUMNS, "running_volume", vwap.alias("vwap"))


def compute_intraday_ratios(
    bars: DataFrame, segments: SegmentPlan | None = None
) -> DataFrame:
    """Compute the ``ratio`` of each close to the previous close per symbol and ``trade_date``.

    Each row includes the ``block`` of the current close.
    """
    segments = segments or SegmentPlan.plan(bars)
    closes = bars.withColumns(
        {"ticks": to_ticks("close_price"), "block": segments.block_of(bars)}
    )
    previous_close_spec = {"before": (F.max, F.struct("bar_time", "ticks"))}
    with_previous = segments.with_running_by_day(
        closes, previous_close_spec, inclusive=False
    )
    ratio = (F.col("ticks") / F.col("before.ticks")).alias("ratio")
    return with_previous.filter(F.col("before").isNotNull()).select(
        *SYMBOL_DAY_KEY, "block", ratio
    )


def realized_volatility(
    bars: DataFrame, segments: SegmentPlan | None = None
) -> DataFrame:
    """Compute the square root of the sum of squared bar-to-bar log returns per symbol and day."""
    segments = segments or SegmentPlan.plan(bars)
    returns = compute_intraday_ratios(bars, segments).withColumn("move", F.log("ratio"))
    group_keys = (
        [*SYMBOL_DAY_KEY, "block"] if segments.has_dense_days else SYMBOL_DAY_KEY
    )
    totals = returns.groupBy(*group_keys).agg(
        F.count("*").alias("move_count"),
        F.sum(F.col("move") * F.col("move")).alias("squares"),
        F.max(F.abs("move")).alias("largest_move"),
    )
    if segments.has_dense_days:
        # Blocks are aggregated without a shuffle. Merge them in partitions also sized by row count.
        grouped_by_day = totals.repartition(
            segments.partitions, *SYMBOL_DAY_KEY
        ).groupBy(*SYMBOL_DAY_KEY)
        totals = grouped_by_day.agg(
            F.sum("move_count").alias("move_count"),
            F.sum("squares").alias("squares"),
            F.max("largest_move").alias("largest_move"),
        )
    volatility = F.sqrt("squares").alias("volatility")
    return totals.select(*SYMBOL_DAY_KEY, "move_count", volatility, "largest_move")


def return_tails(
    bars: DataFrame, segments: SegmentPlan | None = None, accuracy: int = 2_000
) -> DataFrame:
    """Estimate daily ``TAIL_QUANTILES`` of all bar-to-bar returns, within ``1 / accuracy`` rank error."""
    quantiles = F.percentile_approx(
        F.col("ratio") - 1, list(TAIL_QUANTILES.values()), accuracy
    ).alias("tails")
    ratios = compute_intraday_ratios(bars, segments)
    daily_stats = ratios.groupBy("trade_date").agg(
        F.count("*").alias("move_count"), quantiles
    )
    quantile_columns = [
        F.col("tails")[index].alias(name) for index, name in enumerate(TAIL_QUANTILES)
    ]
    return daily_stats.select("trade_date", "move_count", *quantile_columns)


def _span_aggregates(suffix: str, condition: Column) -> dict[str, AggregateSpec]:
    close = F.when(condition, F.col("close_price"))
    return {
        f"bars_{suffix}": (F.sum, condition.cast("int")),
        f"high_{suffix}": (F.max, close),
        f"low_{suffix}": (F.min, close),
        f"volume_{suffix}": (
            F.sum,
            F.coalesce(F.when(condition, F.col("volume")), F.lit(0)),
        ),
    }


def trailing_day_range(
    bars: DataFrame, segments: SegmentPlan | None = None
) -> DataFrame:
    """Compute the trailing 24-hour bar count, highest and lowest close, and volume at each bar.

    Spark recomputes a sliding frame for every row, which is quadratic for one-second bars. Instead,
    split the window into today up to the bar and yesterday after the same time of day. Each bar is
    duplicated one day later, so one forward and one reverse running aggregate cover the window.
    """
    is_shifted = F.col("is_echo")
    shift_flags = F.explode(F.lit([False, True])).alias("is_echo")
    shifted_time = F.col("bar_time") + minutes(is_shifted.cast("int") * MINUTES_PER_DAY)
    exploded = bars.select(
        *KEY_COLUMNS, "close_price", "volume", shift_flags
    ).withColumn("bar_time", shifted_time)
    block = (segments or SegmentPlan.plan(bars)).block_of_day(exploded)

    partials = with_running_aggregates(
        with_trade_date(exploded),
        _span_aggregates("yesterday", is_shifted),
        SYMBOL_DAY_KEY,
        None if block is None else -block,
        [F.desc("bar_time"), "is_echo"],
    )
    today_specs = _span_aggregates("today", F.lit(True))
    return with_running_aggregates(
        partials.filter(~is_shifted), today_specs, SYMBOL_DAY_KEY, block, ["bar_time"]
    ).select(
        *KEY_COLUMNS,
        (F.col("bars_today") + F.col("bars_yesterday")).alias("bar_count"),
        F.greatest("high_today", "high_yesterday").alias("high_close"),
        F.least("low_today", "low_yesterday").alias("low_close"),
        (F.col("volume_today") + F.col("volume_yesterday")).alias("span_volume"),
    )
