"""Streaming jobs that deduplicate by highest ``arrival_id``, regardless of batch order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators.dedup import has_key, get_rows_missing_key, latest_bars
from barloom.schema import KEY_COLUMNS
from barloom.sinks.table import StoredTable
from barloom.streaming.job import StreamJob


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    return latest_bars(df, F.min("first_loaded_at").alias("first_loaded_at"))


class KeyedUpsert(StreamJob):
    """Upsert bars by symbol and time, preserving the time each was first loaded."""

    @property
    def bars(self) -> StoredTable:
        """The bars table, keyed by symbol and time."""
        return self.table("bars", by_day="bar_time", key=KEY_COLUMNS)

    def process(self, df: DataFrame, batch: int) -> None:
        self.table("quarantine").append(get_rows_missing_key(df), batch)
        incoming_df = _deduplicate_by_key(
            df.withColumn("first_loaded_at", F.col("loaded_at"))
        )
        days = self.bars.parts_of(df.filter(has_key())) if self.bars.exists() else ()
        self.bars.merge(
            incoming_df,
            lambda old, new: _deduplicate_by_key(old.unionByName(new)),
            batch,
            days,
        )

    def result(self) -> DataFrame:
        return self.bars.read().drop("loaded_at")


def get_latest_quotes(df: DataFrame) -> DataFrame:
    """Return each symbol's latest bar and price change; ``bars`` holds its last two full bars."""
    bars = latest_bars(df)
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("bar_time"))
    )
    latest_two_df = bars.withColumn("age", recency_rank).filter(F.col("age") <= 2)
    grouped_df = latest_two_df.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("age", *bars.columns))).alias("bars")
    )
    latest = F.get("bars", 0)
    previous = F.get("bars", 1)
    return grouped_df.select(
        "symbol",
        *[latest[name].alias(name) for name in ("bar_time", "close_price", "volume")],
        previous["bar_time"].alias("previous_time"),
        previous["close_price"].alias("previous_close"),
        (latest["close_price"] - previous["close_price"]).alias("price_change"),
        "bars",
    )


class LatestQuotes(StreamJob):
    """Maintain the latest quote per symbol. Bars older than the last two are never needed again."""

    @property
    def board(self) -> StoredTable:
        """The latest quotes table, with one row per symbol."""
        return self.table("board")

    def process(self, df: DataFrame, batch: int) -> None:
        if self.board.exists():
            df = df.unionByName(self.board.read().select(F.inline("bars")).drop("age"))
        self.board.replace(get_latest_quotes(df), batch=batch)

    def result(self) -> DataFrame:
        return self.board.read().drop("bars")
