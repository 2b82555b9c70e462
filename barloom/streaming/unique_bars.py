"""Streaming deduplication and incremental aggregation of bars.

After deduplication, every aggregate here is mergeable: new bars are aggregated separately and then
merged with the stored rows by key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.clock import day_of, minutes, slot_start
from barloom.operators.dedup import (
    has_key,
    get_rows_missing_key,
    union_with_new_flag,
    unique_marked_bars,
)
from barloom.operators.segments import SegmentPlan, reduce_where
from barloom.operators.summary import (
    DEFAULT_INTERVAL_MINUTES,
    MART_COLUMNS,
    SUMMARY_BAR_COLUMNS,
    summarize_daily,
    mart_columns,
    merge_summaries,
)
from barloom.plans.bronze import validate_lines
from barloom.schema import BAR_COLUMNS, KEY_COLUMNS, SYMBOL_DAY_KEY
from barloom.sinks.table import StoredTable
from barloom.sources.bar_text import INTRADAY
from barloom.sources.raw_csv import split_lines_with_offsets
from barloom.streaming.job import StreamJob


class UniqueBars(StreamJob):
    """Append each distinct bar exactly once, no matter how late or often duplicates arrive."""

    @property
    def bars(self) -> StoredTable:
        """All distinct bars seen so far."""
        return self.table("bars", by_day="bar_time")

    def admit(
        self, batch_df: DataFrame, batch: int
    ) -> tuple[DataFrame, SegmentPlan | None]:
        """Deduplicate the batch against earlier batches, then append and return the new bars.

        Also returns the segment plan of the candidate rows, which can be reused for the new bars.
        The plan is ``None`` if the batch was already committed before a restart.
        """
        self.table("quarantine").append(get_rows_missing_key(batch_df), batch)
        bars_table = self.bars
        batch_df = batch_df.filter(has_key())
        segments = None
        if not bars_table.has_batch(batch):
            existing_df = batch_df.limit(0)
            if bars_table.exists():
                existing_df = bars_table.read_around(
                    batch_df,
                    KEY_COLUMNS,
                    set(bars_table.parts_of(batch_df)) & set(bars_table.parts()),
                )
            candidates = union_with_new_flag(existing_df, batch_df)
            segments = SegmentPlan.plan(candidates)
            candidates = segments.thinned(candidates, unique_marked_bars)
            bars = unique_marked_bars(
                candidates.repartition(segments.partitions, *BAR_COLUMNS)
            )
            bars_table.append(bars.filter("is_new").select(*BAR_COLUMNS), batch)
        return bars_table.read_last_write(), segments

    def process(self, batch_df: DataFrame, batch: int) -> None:
        self.admit(batch_df, batch)

    def result(self) -> DataFrame:
        return self.bars.read()


@dataclass(frozen=True)
class DailyMart(UniqueBars):
    """Incrementally update the daily mart so that it matches a full rebuild."""

    interval_minutes: int = DEFAULT_INTERVAL_MINUTES

    @property
    def mart(self) -> StoredTable:
        """The mart columns, plus the summary bars needed to merge later batches."""
        return self.table("mart", by_day="date", key=("symbol", "date"))

    def process(self, batch_df: DataFrame, batch: int) -> None:
        def to_mart_rows(summaries: DataFrame) -> DataFrame:
            return summaries.select(
                *mart_columns(self.interval_minutes), *SUMMARY_BAR_COLUMNS
            )

        def combine(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return to_mart_rows(
                merge_summaries(existing_df.unionByName(updates_df), self.mart.key)
            )

        bars, _ = self.admit(batch_df, batch)
        updates_df = to_mart_rows(summarize_daily(bars))
        self.mart.merge(updates_df, combine, batch, touched=self.bars.version().written)

    def result(self) -> DataFrame:
        return self.mart.read().select(*MART_COLUMNS)


class CsvDailyMart(DailyMart):
    """Maintain the daily mart from intraday bars in the CSV files read by ``stream_files``."""

    @property
    def typed(self) -> StoredTable:
        """All parsed data lines, partitioned by kind: intraday, monthly or quarantined."""
        return self.table("typed", by_value="kind")

    def process(self, batch_df: DataFrame, batch: int) -> None:
        self.typed.append(validate_lines(split_lines_with_offsets(batch_df)), batch)
        super().process(
            self.typed.read_last_write([INTRADAY]).select(*BAR_COLUMNS), batch
        )


def _aggregate_activity(parts: DataFrame, *more_keys: str) -> DataFrame:
    return parts.groupBy("symbol", "window_start", *more_keys).agg(
        F.sum("bar_count").alias("bar_count"),
        F.sum("total_volume").alias("total_volume"),
        F.max("high_close").alias("high_close"),
        F.min("low_close").alias("low_close"),
    )


def compute_sliding_activity(
    bars: DataFrame,
    slide_minutes: int = 15,
    slides_per_window: int = 4,
    segments: SegmentPlan | None = None,
) -> DataFrame:
    """Compute bar count, total volume and close price range over sliding windows.

    Each bar is shuffled once per day on which one of its windows starts, and is exploded into those
    windows after the shuffle. Dense days are pre-aggregated per slide interval.
    """
    segments = segments or SegmentPlan.plan(bars)
    partial_aggs = bars.select(
        "symbol",
        slot_start("bar_time", slide_minutes).alias("window_start"),
        F.lit(1).alias("bar_count"),
        F.col("volume").alias("total_volume"),
        F.col("close_price").alias("high_close"),
        F.col("close_price").alias("low_close"),
    )
    if segments.has_dense_days:
        partial_aggs = reduce_where(
            partial_aggs, segments.is_long(), _aggregate_activity
        )
    window_starts = [
        F.col("window_start") - minutes(offset * slide_minutes)
        for offset in range(slides_per_window)
    ]
    exploded_df = (
        partial_aggs.withColumn(
            "day", F.explode(F.array_distinct(F.array(*map(day_of, window_starts))))
        )
        .repartition(segments.partitions, "symbol", "day")
        .withColumn("window_start", F.explode(F.array(*window_starts)))
        .filter(day_of("window_start").eqNullSafe(F.col("day")))
    )
    return _aggregate_activity(exploded_df, "day").drop("day")


class SlidingActivity(UniqueBars):
    """Maintain per-symbol activity over one-hour windows that slide every 15 minutes."""

    @property
    def windows(self) -> StoredTable:
        """All non-empty windows, including those still open."""
        return self.table(
            "windows", by_day="window_start", key=("symbol", "window_start")
        )

    def process(self, batch_df: DataFrame, batch: int) -> None:
        bars, segments = self.admit(batch_df, batch)
        segments = segments or SegmentPlan.plan(bars)

        def combine(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            combined_df = existing_df.unionByName(updates_df)
            return _aggregate_activity(
                combined_df.repartition(segments.partitions, *self.windows.key)
            )

        self.windows.merge(
            compute_sliding_activity(bars, segments=segments), combine, batch
        )

    def result(self) -> DataFrame:
        return self.windows.read()


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Merge sessions in each group that overlap or are at most ``gap_minutes`` apart."""
    window_spec = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "follows_gap",
            F.col("session_start") > max_previous_end + minutes(gap_minutes),
        )
        .withColumn("session_no", F.count_if("follows_gap").over(window_spec))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("bar_count").alias("bar_count"),
            F.sum("total_volume").alias("total_volume"),
        )
        .drop("session_no")
    )


def build_partial_sessions(bars: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate bars into one partial session per symbol and ``gap_minutes`` time bucket.

    Bars in one bucket always share a session. Even dense symbols reduce to a few rows per day.
    """
    buckets = bars.groupBy("symbol", slot_start("bar_time", gap_minutes).alias("slot"))
    return buckets.agg(
        F.min("bar_time").alias("session_start"),
        F.max("bar_time").alias("session_end"),
        F.count("*").alias("bar_count"),
        F.sum("volume").alias("total_volume"),
    ).drop("slot")


@dataclass(frozen=True)
class TradingSessions(UniqueBars):
    """Sessionize each symbol's bars by inactivity gap. A late bar may merge two sessions."""

    gap_minutes: int = 60

    @property
    def sessions(self) -> StoredTable:
        """All sessions, including open ones, split at midnight. ``result`` merges across days."""
        return self.table("sessions", by_day="trade_date", key=SYMBOL_DAY_KEY)

    def process(self, batch_df: DataFrame, batch: int) -> None:
        def combine(*session_dfs: DataFrame) -> DataFrame:
            return merge_sessions(
                reduce(DataFrame.union, session_dfs), SYMBOL_DAY_KEY, self.gap_minutes
            )

        bars, _ = self.admit(batch_df, batch)
        updates_df = build_partial_sessions(bars, self.gap_minutes)
        updates_df = combine(
            updates_df.withColumn("trade_date", day_of("session_start"))
        )
        self.sessions.merge(
            updates_df, combine, batch, touched=self.bars.version().written
        )

    def result(self) -> DataFrame:
        return merge_sessions(self.sessions.read(), ["symbol"], self.gap_minutes)
