"""Watchlists: comma-separated symbols, neither trimmed nor case-folded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.joins import HotKeys


def explode_watchlists(watchlists: DataFrame) -> DataFrame:
    """Return one ``(list_id, list_size, symbol)`` row per list and distinct non-empty entry."""
    entries = F.array_distinct(F.array_remove(F.split("symbols", ","), ""))
    lists_df = watchlists.select("list_id", entries.alias("entries"))
    lists_df = lists_df.withColumn("list_size", F.size("entries"))
    return lists_df.select("list_id", "list_size", F.explode("entries").alias("symbol"))


def watched_symbols(watchlists: DataFrame) -> DataFrame:
    """Return the distinct symbols across all watchlists."""
    return explode_watchlists(watchlists).select("symbol").distinct()


def filter_watched_symbols(
    df: DataFrame, watchlists: DataFrame, spread_by: str
) -> DataFrame:
    """Filter to watchlist symbols, using a semi join because the lists grow with the market."""
    hot_keys = HotKeys.find(df, ["symbol"])
    return hot_keys.join(df, watched_symbols(watchlists), spread_by, how="left_semi")
