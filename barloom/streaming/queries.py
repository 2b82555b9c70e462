"""Entry points that run each streaming job on the available input in a directory of tables.

Rerunning a job with the same ``root`` processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.tables import read_table, stream_table
from barloom.streaming.alerts import PriceAlerts
from barloom.streaming.landing import BronzeLoad, ReplyIngest
from barloom.streaming.latest import KeyedUpsert, LatestQuotes
from barloom.streaming.store_match import StoreMatch, union_stores
from barloom.streaming.unique_bars import (
    DailyMart,
    SlidingActivity,
    TradingSessions,
    UniqueBars,
)
from barloom.workspace import new_scratch_path


def _resolve_root(spark: SparkSession, root: str | None) -> str:
    return root or new_scratch_path(spark, "stream")


def _stream_first_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "time_series")


def _stream_both_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    second_store = stream_table(spark, data_dir, "time_series_s3")
    return union_stores(_stream_first_store(spark, data_dir), second_store)


def stream_daily_mart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally update the daily mart, handling late and duplicate bars."""
    return DailyMart(spark, _resolve_root(spark, root)).catch_up(
        _stream_first_store(spark, data_dir)
    )


def stream_distinct_bars(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate bars across both stores, emitting each distinct bar exactly once."""
    return UniqueBars(spark, _resolve_root(spark, root)).catch_up(
        _stream_both_stores(spark, data_dir)
    )


def stream_sliding_activity(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate volume and price range per symbol over one-hour windows sliding by 15 minutes."""
    return SlidingActivity(spark, _resolve_root(spark, root)).catch_up(
        _stream_first_store(spark, data_dir)
    )


def stream_trading_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally group each symbol's bars into sessions of continuous trading."""
    return TradingSessions(spark, _resolve_root(spark, root)).catch_up(
        _stream_first_store(spark, data_dir)
    )


def stream_keyed_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert bars by key, handling out-of-order batches."""
    return KeyedUpsert(spark, _resolve_root(spark, root)).catch_up(
        _stream_first_store(spark, data_dir)
    )


def stream_latest_quote(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the latest quote and price change for each symbol."""
    return LatestQuotes(spark, _resolve_root(spark, root)).catch_up(
        _stream_first_store(spark, data_dir)
    )


def stream_price_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None, percent: int = 5
) -> DataFrame:
    """Emit an alert when a symbol's latest price moves at least ``percent`` percent."""
    return PriceAlerts(spark, _resolve_root(spark, root), percent).catch_up(
        _stream_first_store(spark, data_dir)
    )


def stream_store_match(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reconcile the second store against the first, returning matched and unmatched rows."""
    return StoreMatch(spark, _resolve_root(spark, root)).catch_up(
        _stream_both_stores(spark, data_dir)
    )


def stream_reply_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest provider responses as they arrive and write an audit record for each."""
    job = ReplyIngest(
        spark, _resolve_root(spark, root), read_table(spark, data_dir, "watchlists")
    )
    return job.catch_up(stream_table(spark, data_dir, "provider_replies"))


def stream_bronze_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally load bronze lines into the typed table and record per-file load statistics."""
    lines = stream_table(spark, data_dir, "bronze_lines")
    return BronzeLoad(spark, _resolve_root(spark, root)).catch_up(lines)
