"""As-of joins and salted joins for skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.clock import day_of, minutes, seconds_between, slot_start
from barloom.workspace import get_shuffle_partitions

ROWS_PER_TASK = 50_000
MIN_ROWS_PER_SALT = 64


@dataclass(frozen=True)
class HotKeys:
    """A table's skewed join keys and the number of salt buckets (``lanes``) they need.

    With P shuffle partitions, at most P keys can exceed the average partition size, and more than
    P salt buckets would add no parallelism. Both counts are therefore capped at P.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    lanes: int

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
    ) -> HotKeys:
        """Detect hot keys in ``df``, which may be a cheaper proxy with similar key frequencies."""
        return cls.among(df.groupBy(*keys).count(), keys, rows_per_task)

    @classmethod
    def among(
        cls, counts: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
    ) -> HotKeys:
        """Detect hot keys from a precomputed ``count`` per key.

        ``rows_per_task`` defaults to a quarter of the average partition size, with a minimum of
        ``MIN_ROWS_PER_SALT``.
        """
        num_partitions = get_shuffle_partitions(counts.sparkSession)
        if rows_per_task is None:
            total_rows = counts.agg(F.sum("count")).first()[0] or 0
            rows_per_task = max(MIN_ROWS_PER_SALT, total_rows // (4 * num_partitions))
        frequent = counts.filter(F.col("count") > rows_per_task).select(
            F.xxhash64(*keys), "count"
        )
        hot = dict(frequent.orderBy(F.desc("count")).limit(num_partitions).collect())
        max_count = max(hot.values(), default=1)
        num_salts = min(math.ceil(max_count / rows_per_task), num_partitions)
        return cls(
            tuple(keys),
            tuple(h for h in hot if hot[h] > max_count / num_salts),
            num_salts,
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        spread_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join, salting only the hot keys.

        Hot-key rows are salted by hashing ``spread_by``, and their lookup rows are replicated for
        each salt. Spark still broadcasts the lookup if it is small enough. The join keys must have
        the same types on both sides.
        """
        if not self.hashes:
            return df.join(lookup, list(self.keys), how)
        num_salts = F.when(
            F.xxhash64(*self.keys).isin(*self.hashes), self.lanes
        ).otherwise(1)
        salted = df.withColumn(
            "_lane", F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
        )
        replicated = lookup.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self.keys, "_lane"], how).drop("_lane")


def _forward_fill_quotes(
    quotes: DataFrame, time_col: str, max_age_minutes: int
) -> DataFrame:
    """Forward-fill each minute's last quote into later minutes that start while it still applies."""
    last_quotes = quotes.groupBy(slot_start(time_col, 1).alias("_minute")).agg(
        F.max(time_col).alias(time_col), F.max_by("_quote", time_col).alias("_quote")
    )
    next_minute = F.lead("_minute").over(
        Window.partitionBy(day_of("_minute")).orderBy("_minute")
    )
    gap_minutes = F.floor(seconds_between("_minute", next_minute) / 60)
    return (
        last_quotes.withColumn(
            "_reach", F.least(gap_minutes, F.lit(max(max_age_minutes, 1)))
        )
        .withColumn("_age", F.explode(F.sequence(F.lit(1), "_reach")))
        .select(
            time_col,
            "_quote",
            (F.col("_minute") + minutes(F.col("_age"))).alias("_minute"),
        )
    )


def join_as_of(
    df: DataFrame,
    quotes: DataFrame,
    time_col: str,
    quote_time_col: str,
    max_age_minutes: int,
    spread_by: str,
    num_salts: int = 64,
) -> DataFrame:
    """Join each row to the latest quote at or before its timestamp, or to nulls if it is stale.

    ``quotes`` must be a single series with unique timestamps. Many rows share a timestamp, so only
    distinct timestamps are sorted with the quotes, partitioned by minute. Matches are joined back
    on a salted key to avoid skew at busy times such as the market open.
    """
    df = df.withColumn("_lane", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    join_keys = df.select(time_col, "_lane").distinct()
    lookup = quotes.select(
        F.col(quote_time_col).alias(time_col), F.struct(*quotes.columns).alias("_quote")
    )
    timeline = (
        join_keys.unionByName(lookup, allowMissingColumns=True)
        .withColumn("_minute", slot_start(time_col, 1))
        .unionByName(
            _forward_fill_quotes(lookup, time_col, max_age_minutes),
            allowMissingColumns=True,
        )
    )
    quotes_first = Window.partitionBy("_minute").orderBy(
        time_col, F.asc_nulls_first("_lane")
    )
    running_window = quotes_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_fresh = F.col("_quote")[quote_time_col] + minutes(max_age_minutes) >= F.col(
        time_col
    )
    matches = timeline.select(
        time_col,
        "_lane",
        F.last("_quote", ignorenulls=True).over(running_window).alias("_quote"),
    ).filter(F.col("_lane").isNotNull() & is_fresh)
    joined = df.join(matches, [time_col, "_lane"], "left")
    return joined.select("*", "_quote.*").drop("_lane", "_quote")
