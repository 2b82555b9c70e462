"""Detect stock splits and redenominations in unadjusted bars and back-adjust earlier bars.

No corporate actions data is available, so splits are inferred from prices: the price jumps between
two trading days by approximately a common split ratio and stays at the new level. The last check
excludes bad ticks. A real crash that halves a price overnight is indistinguishable from a split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import day_of
from barloom.operators.daily import with_trade_date, symbol_day_window
from barloom.operators.joins import HotKeys
from barloom.schema import KEY_COLUMNS, PRICE_TYPE, PRICE_COLUMNS, SYMBOL_DAY_KEY

# New units per old unit. The inverse of each is a reverse split.
CUSTOMARY_RATIOS = (
    *(1.5, 2, 2.5, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 40, 50),
    *(100, 200, 500, 1_000, 10_000, 100_000, 1_000_000),
)

# Maximum log deviation from the split ratio, for the overnight jump and the price level shift.
JUMP_TOLERANCE = math.log(1.08)
LEVEL_TOLERANCE = math.log(1.2)

LEVEL_DAYS = 3
MIN_BARS_EACH_SIDE = 2


def _median(values: Column) -> Column:
    return F.get(F.sort_array(values), F.shiftright(F.size(values), 1))


def _typical_price() -> Column:
    """Return the median of a bar's positive open, close and mid-range, robust to one bad price."""
    open_price, high_price, low_price, close_price = (
        F.when(F.col(name) > 0, F.col(name).cast("double")) for name in PRICE_COLUMNS
    )
    mid = F.coalesce((high_price + low_price) / 2, high_price, low_price)
    return F.greatest(
        F.least(open_price, close_price),
        F.least(F.greatest(open_price, close_price), mid),
    )


def _flag_split_days(bars: DataFrame) -> DataFrame:
    """Return one row per symbol and day, with ``split_ratio`` set on the first post-split day."""
    priced_bars = with_trade_date(bars).withColumn("price", _typical_price())
    daily = priced_bars.groupBy(*SYMBOL_DAY_KEY).agg(
        F.min_by("price", "bar_time").alias("price_after"),
        F.max_by("price", "bar_time").alias("last_price"),
        F.count("*").alias("bars"),
    )
    lookback = symbol_day_window().rowsBetween(-LEVEL_DAYS, -1)
    lookahead = symbol_day_window().rowsBetween(0, LEVEL_DAYS - 1)
    daily = daily.withColumns(
        {
            "price_before": F.lag("last_price").over(symbol_day_window()),
            "levels_before": F.collect_list("price_after").over(lookback),
            "levels_after": F.collect_list("last_price").over(lookahead),
            "evidence": F.least(
                F.sum("bars").over(lookback), F.sum("bars").over(lookahead)
            ),
        }
    )

    log_jump = F.log(F.col("price_before") / F.col("price_after"))
    candidates = F.transform(
        F.lit([float(ratio) for ratio in CUSTOMARY_RATIOS]),
        lambda x: F.struct(
            F.abs(F.abs(log_jump) - F.log(x)).alias("miss"), x.alias("size")
        ),
    )
    is_large_jump = F.abs(log_jump) >= math.log(min(CUSTOMARY_RATIOS)) - JUMP_TOLERANCE
    daily = daily.withColumn("nearest", F.when(is_large_jump, F.array_min(candidates)))

    split_ratio = F.when(log_jump > 0, F.col("nearest.size")).otherwise(
        1 / F.col("nearest.size")
    )
    level_shift = _median(F.col("levels_before")) / _median(F.col("levels_after"))
    is_split = (
        (F.col("nearest.miss") <= JUMP_TOLERANCE)
        & (F.col("evidence") >= MIN_BARS_EACH_SIDE)
        & (F.abs(F.log(level_shift / split_ratio)) <= LEVEL_TOLERANCE)
    )
    return daily.withColumn(
        "split_ratio", F.when(is_large_jump, F.when(is_split, split_ratio))
    )


def detect_splits(bars: DataFrame) -> DataFrame:
    """Return each split's date, ratio and pre/post prices from keyed bars with a positive close."""
    splits = _flag_split_days(bars).filter(F.col("split_ratio").isNotNull())
    price_cols = [
        F.col(name).cast(PRICE_TYPE) for name in ("price_before", "price_after")
    ]
    return splits.select("symbol", "trade_date", "split_ratio", *price_cols)


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Split-adjust the prices and volume of all keyed bars, including those without a valid close.

    Splits are detected only from bars with a positive close. ``split_factor`` is the product of
    the ratios of all splits after the bar's trade date.
    """
    splits = (
        detect_splits(bars.filter(F.col("close_price") > 0))
        .groupBy("symbol")
        .agg(
            F.sort_array(F.collect_list(F.struct("trade_date", "split_ratio"))).alias(
                "splits"
            )
        )
    )
    later_splits = F.filter(
        "splits", lambda split: split["trade_date"] > day_of("bar_time")
    )
    product = F.aggregate(
        later_splits, F.lit(1.0), lambda acc, split: acc * split["split_ratio"]
    )
    joined = HotKeys.find(bars, ["symbol"]).join(bars, splits, "bar_time", how="left")
    joined = joined.withColumn("split_factor", F.coalesce(product, F.lit(1.0)))
    factor = F.col("split_factor")
    return joined.select(
        *KEY_COLUMNS,
        "close_price",
        "volume",
        factor,
        *[
            (F.col(name).cast("double") / factor).alias(
                f"adjusted_{name.removesuffix('_price')}"
            )
            for name in PRICE_COLUMNS
        ],
        (F.col("volume") * factor).alias("adjusted_volume"),
    )


def compute_total_changes(adjusted_bars: DataFrame) -> DataFrame:
    """Compute each symbol's percent change from first to last positive close, and total volume."""
    valid_close_time = F.when(F.col("close_price") > 0, F.col("bar_time"))

    def percent_change(close_col: str) -> Column:
        first, last = (
            agg(F.col(close_col).cast("double"), valid_close_time)
            for agg in (F.min_by, F.max_by)
        )
        return (last / first - 1) * 100

    return adjusted_bars.groupBy("symbol").agg(
        F.min_by("split_factor", "bar_time").alias("split_factor"),
        percent_change("close_price").alias("quoted_change"),
        percent_change("adjusted_close").alias("adjusted_change"),
        F.sum("adjusted_volume").alias("adjusted_volume"),
    )
