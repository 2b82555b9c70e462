"""Track bar revisions and restatements of the daily metrics derived from bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.clock import day_of
from barloom.operators.daily import with_trade_date
from barloom.operators.dedup import has_key, latest_bars, newest
from barloom.schema import KEY_COLUMNS, SYMBOL_DAY_KEY, VALUE_COLUMNS
from barloom.workspace import materialize

ARRIVAL_BLOCKS = 64

_BLOCK_KEY = [*KEY_COLUMNS, "block"]
_SALT_BUCKETS = 64


def _bisect_right(value: Column, boundaries: Sequence[int], offset: int = 0) -> Column:
    """Count the sorted ``boundaries`` at or below ``value`` using binary search."""
    if not boundaries:
        return F.lit(offset)
    middle = len(boundaries) // 2
    lower = _bisect_right(value, boundaries[:middle], offset)
    upper = _bisect_right(value, boundaries[middle + 1 :], offset + middle + 1)
    return F.when(value < boundaries[middle], lower).otherwise(upper)


def _get_revised_bar_arrivals(df: DataFrame) -> DataFrame:
    """Return the distinct arrivals of bars that have more than one set of values.

    The semi join is salted. A bitmask records the salt buckets each bar uses, so its key is
    replicated only to those buckets.
    """
    df = df.filter(has_key()).withColumn(
        "lane", F.pmod(F.hash("arrival_id"), F.lit(_SALT_BUCKETS))
    )
    is_revised = F.greatest(
        *[F.min(name) != F.max(name) for name in VALUE_COLUMNS],
        *[F.count(name).between(1, F.count("*") - 1) for name in VALUE_COLUMNS],
    )
    salt_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("lane"))
    )
    revised_keys = (
        df.groupBy(*KEY_COLUMNS)
        .agg(is_revised.alias("varies"), salt_mask.alias("used_lanes"))
        .filter("varies")
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1))))
        .filter(F.getbit("used_lanes", "lane") == 1)
    )
    arrivals = (
        df.join(revised_keys, [*KEY_COLUMNS, "lane"], "left_semi")
        .drop("lane")
        .distinct()
    )
    return arrivals.select(
        *KEY_COLUMNS, "arrival_id", "loaded_at", F.struct(*VALUE_COLUMNS).alias("bar")
    )


def _with_version_no(arrivals: DataFrame, num_blocks: int) -> DataFrame:
    """Add a ``version_no`` that increments whenever a bar's values change between arrivals.

    A bar can have unboundedly many arrivals, so changes are counted within ``arrival_id`` ranges.
    Only the first and last values of each range are then compared with the adjacent ranges.
    """
    probabilities = [i / num_blocks for i in range(1, num_blocks)]
    quantiles = arrivals.approxQuantile("arrival_id", probabilities, 0.25 / num_blocks)
    boundaries = sorted({int(quantile) for quantile in quantiles})
    arrivals = arrivals.withColumn(
        "block", _bisect_right(F.col("arrival_id"), boundaries)
    )

    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("arrival_id")
    has_changed = F.coalesce(
        F.col("bar") != F.lag("bar").over(block_window), F.lit(False)
    )
    change_counts = arrivals.withColumn("changed", has_changed.cast("int")).withColumn(
        "changes", F.sum("changed").over(block_window)
    )
    block_summaries = change_counts.groupBy(*_BLOCK_KEY).agg(
        F.min_by("bar", "arrival_id").alias("first_bar"),
        F.max_by("bar", "arrival_id").alias("last_bar"),
        F.max("changes").alias("changes"),
    )
    bar_window = Window.partitionBy(*KEY_COLUMNS).orderBy("block")
    is_new_version = ~F.col("first_bar").eqNullSafe(F.lag("last_bar").over(bar_window))
    block_offsets = block_summaries.withColumn(
        "added", is_new_version.cast("int") + F.col("changes")
    ).select(
        *_BLOCK_KEY,
        (F.sum("added").over(bar_window) - F.col("changes")).alias("first_version"),
    )
    version_no = (F.col("first_version") + F.col("changes")).cast("int")
    return change_counts.join(block_offsets, _BLOCK_KEY).withColumn(
        "version_no", version_no
    )


def build_revision_history(
    df: DataFrame, num_blocks: int = ARRIVAL_BLOCKS
) -> DataFrame:
    """Return every version of each revised bar with its validity period (SCD Type 2)."""
    arrivals = _with_version_no(materialize(_get_revised_bar_arrivals(df)), num_blocks)
    # An arrival counts towards its own version and also marks the end of the previous one.
    exploded = arrivals.withColumn(
        "is_own", F.explode(F.array(F.lit(True), F.lit(False)))
    )
    is_own_version = F.col("is_own")
    version_no = F.col("version_no") - (~is_own_version).cast("int")

    def get_first_value(name: str, condition: Column) -> Column:
        return F.min_by(name, F.when(condition, F.col("arrival_id")))

    versions = exploded.groupBy(*KEY_COLUMNS, version_no.alias("version_no")).agg(
        *[
            get_first_value(f"bar.{name}", is_own_version).alias(name)
            for name in VALUE_COLUMNS
        ],
        get_first_value("loaded_at", is_own_version).alias("valid_from"),
        get_first_value("loaded_at", ~is_own_version).alias("valid_to"),
        F.count_if(is_own_version).alias("deliveries"),
    )
    return versions.filter(F.col("deliveries") > 0)


def find_restatements(df: DataFrame) -> DataFrame:
    """Return symbol-days whose current metrics differ from those as of the end of the next day."""
    is_on_time = F.datediff(day_of("loaded_at"), day_of("bar_time")) <= 1
    bars = latest_bars(
        df,
        F.bool_or(is_on_time).alias("was_known"),
        *newest(["volume", "close_price"], is_on_time, "known_"),
    )
    known_bar_time = F.when(F.col("was_known"), F.col("bar_time"))
    daily_metrics = (
        with_trade_date(bars)
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            F.count_if("was_known").alias("first_bars"),
            F.count("*").alias("current_bars"),
            F.sum("known_volume").alias("first_volume"),
            F.sum("volume").alias("current_volume"),
            F.max_by("known_close_price", known_bar_time).alias("first_close"),
            F.max_by("close_price", "bar_time").alias("current_close"),
        )
    )
    initial_metrics, current_metrics = (
        F.struct(
            *[
                F.col(f"{prefix}_{name}").alias(name)
                for name in ("bars", "volume", "close")
            ]
        )
        for prefix in ("first", "current")
    )
    return daily_metrics.filter(~initial_metrics.eqNullSafe(current_metrics))
