"""Incrementally refresh a stored daily mart built from keyed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators.daily import with_trade_date
from barloom.operators.dedup import has_key, latest_bars
from barloom.operators.joins import HotKeys
from barloom.operators.pruning import prune_by_day_ranges
from barloom.operators.summary import (
    DEFAULT_INTERVAL_MINUTES,
    daily_mart,
    summarize_daily,
    mart_columns,
)
from barloom.schema import SYMBOL_DAY_KEY
from barloom.sinks.table import StoredTable
from barloom.workspace import materialize


def get_mart_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the daily mart table, partitioned by date."""
    return StoredTable(spark, path, by_day="date")


def rebuild(
    df: DataFrame, path: str, interval_minutes: int = DEFAULT_INTERVAL_MINUTES
) -> StoredTable:
    """Rebuild the stored daily mart from the latest version of each bar."""
    mart_df = daily_mart(latest_bars(df), interval_minutes)
    return get_mart_table(df.sparkSession, path).replace(mart_df)


def refresh(
    existing_df: DataFrame,
    delta_df: DataFrame,
    path: str,
    interval_minutes: int = DEFAULT_INTERVAL_MINUTES,
) -> DataFrame:
    """Recompute the symbol-days in ``delta_df`` and upsert them into the mart of ``existing_df``.

    A correction can lower a day's maximum, so affected days are reaggregated from all their rows.
    Returns the refreshed rows; ``is_new`` flags those not previously in the mart.
    """
    delta_df = with_trade_date(delta_df.filter(has_key()))
    affected_keys_df = materialize(delta_df.select(*SYMBOL_DAY_KEY).distinct())
    pruned_df = with_trade_date(prune_by_day_ranges(existing_df, delta_df, "bar_time"))
    history_df = HotKeys.find(pruned_df, SYMBOL_DAY_KEY).join(
        pruned_df, affected_keys_df, "arrival_id", how="left_semi"
    )

    combined_df = history_df.withColumn("is_new", F.lit(False)).unionByName(
        delta_df.withColumn("is_new", F.lit(True))
    )
    all_new = F.bool_and("is_new").alias("is_new")
    summary_df = summarize_daily(latest_bars(combined_df, all_new), all_new)
    refreshed_df = materialize(
        summary_df.select(*mart_columns(interval_minutes), "is_new")
    )
    get_mart_table(existing_df.sparkSession, path).upsert(
        refreshed_df.drop("is_new"), ["symbol", "date"]
    )
    return refreshed_df
