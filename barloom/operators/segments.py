"""Split bars into chunks of bounded size, based on the measured row distribution.

Many operations run per symbol and day. If no symbol-day is dense, rows are repartitioned on that
key once, and deduplication and windows need no further shuffle of the bars. The row count also sets
the number of partitions, so a larger table gets more tasks rather than larger ones.

Running sums, minima and maxima use *blocks*: days, or minutes where days are dense.

Other sequential computations use *segments*. Most symbols fit into one. A long history is numbered
block by block and split every ``size`` bars. Each segment can include copies of the preceding bars
as a lead-in, so a fixed-length lookback gives the same result as on the unsplit history.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.clock import MINUTES_PER_DAY, day_of, slot_minute, slot_start
from barloom.operators.daily import with_trade_date
from barloom.operators.dedup import has_key, latest_bars
from barloom.operators.ordering import (
    AggregateSpec,
    with_preceding_total,
    with_running_aggregates,
)
from barloom.schema import SYMBOL_DAY_KEY
from barloom.workspace import compute_num_partitions

SEGMENT_SIZE = 32_768
MAX_LISTED_SYMBOLS = 10_000

# A symbol-day is dense above this row count, or above this fraction of all rows unless it is tiny.
MAX_DAY_SIZE = 150_000
MAX_DAY_SHARE = 0.02
TINY_DAY_SIZE = 5_000

SEGMENT_KEY = ("symbol", "segment")

Reduction = Callable[[DataFrame], DataFrame]


def segment_window() -> WindowSpec:
    """Return a time-ordered window over each segment, including its lead-in."""
    return Window.partitionBy(*SEGMENT_KEY).orderBy("bar_time")


def reduce_where(rows: DataFrame, condition: Column, reducer: Reduction) -> DataFrame:
    """Apply ``reducer`` to the rows matching ``condition`` and union with the remaining rows."""
    is_match = F.coalesce(condition, F.lit(False))
    reduced = reducer(rows.filter(is_match))
    return reduced.union(rows.filter(~is_match).select(*reduced.columns))


def _minute_hash() -> Column:
    return F.xxhash64("symbol", slot_start("bar_time", 1))


@dataclass(frozen=True)
class SegmentPlan:
    """Which symbols need cutting. With too many to list, ``long_symbols`` is None: all are cut.

    ``floods`` has the hashes of their overfull minutes, and likewise is None if those are too many.
    """

    size: int
    long_symbols: tuple[str, ...] | None
    has_dense_days: bool
    partitions: int
    floods: tuple[int, ...] | None = ()

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        size: int = SEGMENT_SIZE,
        day_size: int = MAX_DAY_SIZE,
        day_share: float = MAX_DAY_SHARE,
        tiny_day_size: int = TINY_DAY_SIZE,
        max_listed: int = MAX_LISTED_SYMBOLS,
        within_days: bool = False,
        row_weight: int = 1,
    ) -> SegmentPlan:
        """Build a plan from row counts per symbol and day.

        Raw rows work as well as deduplicated bars and are cheaper to count.

        The limits only affect partitioning, never results. With ``within_days``, a symbol counts
        as long based on its largest day rather than the length of its history. ``row_weight``
        makes tasks smaller for operations that hold several rows per input row.
        """
        daily_counts = (
            with_trade_date(rows.filter(has_key())).groupBy(*SYMBOL_DAY_KEY).count()
        )
        symbol_counts = daily_counts.rollup("symbol").agg(
            F.sum("count").alias("rows"), F.max("count").alias("densest")
        )
        size_col, limit = ("densest", tiny_day_size) if within_days else ("rows", size)
        # The rollup adds a row with a null symbol, which holds the table-wide statistics.
        oversized = symbol_counts.filter(
            F.col("symbol").isNull() | (F.col(size_col) > min(limit, day_size))
        )
        stats = (
            oversized.orderBy(F.desc("rows"), "symbol").limit(max_listed + 2).collect()
        )
        if not stats:
            return cls(size, (), has_dense_days=False, partitions=1)
        totals = stats[0]
        long_symbols = tuple(row.symbol for row in stats[1:])
        is_dense = totals.densest > min(
            day_size, max(day_share * totals.rows, tiny_day_size)
        )
        partitions = compute_num_partitions(rows.sparkSession, totals.rows * row_weight)
        plan = cls(
            size,
            long_symbols if len(long_symbols) <= max_listed else None,
            is_dense,
            partitions,
        )
        if not is_dense or totals.densest <= tiny_day_size:
            return plan
        minute_counts = (
            rows.filter(has_key() & plan.is_long()).groupBy(_minute_hash()).count()
        )
        hot_minutes = dict(
            minute_counts.filter(F.col("count") > tiny_day_size)
            .limit(max_listed + 1)
            .collect()
        )
        return replace(
            plan, floods=tuple(hot_minutes) if len(hot_minutes) <= max_listed else None
        )

    @property
    def any_long(self) -> bool:
        """Whether any symbol may span multiple segments."""
        return self.long_symbols != ()

    def thinned(self, rows: DataFrame, reducer: Reduction) -> DataFrame:
        """Apply ``reducer`` to the rows in hot minutes, leaving the others unchanged.

        Partial aggregation collapses duplicates before the shuffle, so no task receives them all.
        """
        if self.floods == ():
            return rows
        is_hot = _minute_hash().isin(*self.floods) if self.floods else self.is_long()
        return reduce_where(rows, is_hot, reducer)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition raw rows by symbol and ``trade_date`` in preparation for ``latest_bars``.

        If any day is dense, rows are also partitioned by block to spread that day across tasks.
        """
        rows = with_trade_date(self.thinned(rows.filter(has_key()), latest_bars))
        if not self.has_dense_days:
            return rows.repartition(self.partitions, *SYMBOL_DAY_KEY)
        rows = rows.withColumn("_block", self.block())
        return rows.repartition(self.partitions, *SYMBOL_DAY_KEY, "_block")

    def block_of(self, bars: DataFrame) -> Column:
        """Return the block ID, reusing any added by ``gather`` to preserve the partitioning."""
        return F.col("_block") if "_block" in bars.columns else self.block()

    def block_of_day(self, bars: DataFrame) -> Column | None:
        """Return the block ID for aggregates that reset daily, or None if no day is dense."""
        return self.block_of(bars) if self.has_dense_days else None

    def with_running_by_day(
        self,
        bars: DataFrame,
        aggregates: Mapping[str, AggregateSpec],
        inclusive: bool = True,
    ) -> DataFrame:
        """Add running aggregates that reset for each symbol and ``trade_date``."""
        return with_running_aggregates(
            with_trade_date(bars),
            aggregates,
            SYMBOL_DAY_KEY,
            self.block_of_day(bars),
            ["bar_time"],
            inclusive,
            is_cut=self.is_long(),
            partitions=self.partitions,
        )

    def block(self, time_col: str = "bar_time") -> Column:
        """Return the block ID for the row's symbol and ``time_col``. IDs increase with time."""
        day_start = F.unix_date(day_of(time_col)).cast("bigint") * MINUTES_PER_DAY
        split_by_minute = self.is_long() & F.lit(self.has_dense_days)
        return day_start + F.when(split_by_minute, slot_minute(time_col, 1)).otherwise(
            0
        )

    def short(self, bars: DataFrame) -> DataFrame:
        """Return the bars of symbols that fit into one segment, assigned to segment 0."""
        segment_cols = {"segment": F.lit(0).cast("bigint"), "is_lead_in": F.lit(False)}
        return bars.filter(~self.is_long()).withColumns(segment_cols)

    def long(self, bars: DataFrame, lead_in: int = 0) -> DataFrame:
        """Split the bars of long symbols by ``segment``, flagging copies with ``is_lead_in``."""
        numbered = with_preceding_total(
            bars.filter(self.is_long()),
            "_position",
            amount=F.lit(1),
            keys=["symbol"],
            block=self.block(),
            order=F.col("bar_time"),
            blocks_at_once=MINUTES_PER_DAY if self.has_dense_days else None,
        )
        first_segment = F.floor(F.col("_position") / self.size)
        last_segment = F.floor((F.col("_position") + lead_in) / self.size)
        copies = numbered.withColumn(
            "segment", F.explode(F.sequence(first_segment, last_segment))
        )
        return copies.withColumn("is_lead_in", F.col("segment") != first_segment).drop(
            "_position"
        )

    def cut(self, bars: DataFrame, lead_in: int = 0) -> DataFrame:
        """Add ``segment`` and ``is_lead_in`` to bars that are unique per symbol and time."""
        short_bars = self.short(bars)
        return (
            short_bars.unionByName(self.long(bars, lead_in))
            if self.any_long
            else short_bars
        )

    def is_long(self) -> Column:
        """Return whether the row's symbol has too many bars for one segment."""
        if self.long_symbols:
            return F.col("symbol").isin(*self.long_symbols)
        return F.lit(self.any_long)
