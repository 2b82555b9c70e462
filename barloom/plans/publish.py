"""Build the marts from landed rows and publish them as Parquet and as search documents.

Documents are built from the Parquet output, so each mart is computed once and both outputs match.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from barloom.operators.dedup import get_rows_missing_key, deduplicate_bars
from barloom.operators.summary import daily_mart, symbol_mart
from barloom.sinks.lake import Lake
from barloom.sinks.table import StoredTable
from barloom.sources.settings import Settings

SYMBOL_MART = "symbol_mart"
DAILY_MART = "daily_mart"


def publish_symbol_mart(
    df: DataFrame, settings: Settings, lake: Lake, run_time: datetime
) -> DataFrame:
    """Publish one row per symbol to a snapshot named after ``run_time``; return those rows."""
    storage = settings.validated().object_storage
    mart_df = symbol_mart(deduplicate_bars(df), settings.interval_minutes)
    published_df = lake.write_snapshot(mart_df, storage, run_time)
    lake.quarantine(storage, SYMBOL_MART).replace(get_rows_missing_key(df))
    lake.index(SYMBOL_MART).export(published_df)
    return published_df


def get_daily_mart_table(lake: Lake, storage: str) -> StoredTable:
    """Return the published daily mart table, partitioned by date."""
    return StoredTable(
        lake.spark, f"{lake.gold_folder(storage)}/{DAILY_MART}", by_day="date"
    )


def publish_daily_mart(df: DataFrame, settings: Settings, lake: Lake) -> DataFrame:
    """Overwrite the published daily mart with one row per symbol and day; return those rows."""
    storage = settings.validated().object_storage
    mart_df = daily_mart(deduplicate_bars(df), settings.interval_minutes)
    published_df = get_daily_mart_table(lake, storage).replace(mart_df).read()
    lake.quarantine(storage, DAILY_MART).replace(get_rows_missing_key(df))
    lake.index(DAILY_MART).export(published_df, keep_others=False)
    return published_df
