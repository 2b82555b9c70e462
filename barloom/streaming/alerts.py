"""Alerts on large price changes between consecutive quotes for a symbol.

A row counts as a quote if its bar time is later than that of every row that arrived before it.
This is computed as a running minimum of ``arrival_id`` in descending bar time order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.prices import to_ticks
from barloom.operators.dedup import has_key
from barloom.operators.ordering import with_running_aggregates
from barloom.operators.segments import SegmentPlan
from barloom.schema import KEY_COLUMNS
from barloom.sinks.table import StoredTable
from barloom.streaming.job import StreamJob
from barloom.workspace import materialize

_QUOTE_COLUMNS = (*KEY_COLUMNS, "arrival_id", "close_price")
_MIN_ARRIVAL_ID = -(2**63)


def get_in_order_quotes(
    df: DataFrame, segments: SegmentPlan | None = None
) -> DataFrame:
    """Return the rows that advanced their symbol's event time on arrival, with their ``block``."""
    block = (segments or SegmentPlan.plan(df)).block()
    first_arrivals = df.groupBy(*KEY_COLUMNS).agg(
        F.min("arrival_id").alias("arrival_id"),
        F.min_by("close_price", "arrival_id").alias("close_price"),
    )
    aggregates = {"earliest": (F.min, F.col("arrival_id"))}
    running_min_df = with_running_aggregates(
        first_arrivals, aggregates, ["symbol"], -block, [F.desc("bar_time")]
    )
    quotes = running_min_df.filter(F.col("arrival_id") == F.col("earliest"))
    return quotes.select(*_QUOTE_COLUMNS, block.alias("block"))


def find_large_price_changes(quotes: DataFrame, threshold_pct: int) -> DataFrame:
    """Return quotes whose close differs from the previous by at least ``threshold_pct`` percent."""
    quotes = quotes.select(
        *KEY_COLUMNS, "block", F.struct(*_QUOTE_COLUMNS[1:]).alias("quote")
    )
    block_window = Window.partitionBy("symbol", "block").orderBy("bar_time")
    within_blocks = quotes.select(
        "symbol", "quote", F.lag("quote").over(block_window).alias("before")
    )
    symbol_window = Window.partitionBy("symbol").orderBy("block")
    across_blocks = (
        quotes.groupBy("symbol", "block")
        .agg(F.min("quote").alias("quote"), F.max("quote").alias("last"))
        .select("symbol", "quote", F.lag("last").over(symbol_window).alias("before"))
    )
    close = to_ticks("quote.close_price")
    previous_close = to_ticks("before.close_price")
    return (
        within_blocks.unionByName(across_blocks)
        .filter(F.abs(close - previous_close) * 100 >= previous_close * threshold_pct)
        .select(
            "quote.arrival_id",
            "symbol",
            "quote.bar_time",
            "quote.close_price",
            F.col("before.bar_time").alias("previous_time"),
            F.col("before.close_price").alias("previous_close"),
            F.when(close > previous_close, "up").otherwise("down").alias("direction"),
        )
    )


@dataclass(frozen=True)
class PriceAlerts(StreamJob):
    """Emit each alert once. Batches must be in arrival order; rows within a batch need not be."""

    percent: int = 5

    @property
    def alerts(self) -> StoredTable:
        """All alerts emitted so far."""
        return self.table("alerts")

    @property
    def last_quotes(self) -> StoredTable:
        """The latest quote per symbol, which is the only state the next batch needs."""
        return self.table("last_quotes")

    def process(self, df: DataFrame, batch: int) -> None:
        if self.last_quotes.has_batch(batch):
            return
        df = df.filter(has_key() & (F.col("close_price") > 0)).select(*_QUOTE_COLUMNS)
        if self.last_quotes.exists():
            # Ranking the stored quote first also filters out old rows that are redelivered.
            state_df = self.last_quotes.read().withColumn(
                "arrival_id", F.lit(_MIN_ARRIVAL_ID)
            )
            df = df.unionByName(state_df)
        quotes = materialize(get_in_order_quotes(df))
        self.alerts.append(find_large_price_changes(quotes, self.percent), batch)
        latest_quotes = quotes.groupBy("symbol").agg(
            F.max("bar_time").alias("bar_time"),
            F.max_by("close_price", "bar_time").alias("close_price"),
        )
        self.last_quotes.replace(latest_quotes, batch=batch)

    def result(self) -> DataFrame:
        return self.alerts.read()
