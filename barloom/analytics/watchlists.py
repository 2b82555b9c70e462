"""Watchlist analytics: daily summaries, pairwise return correlations and co-movement groups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.series import build_returns_matrix
from barloom.operators.components import connected_components
from barloom.operators.daily import daily_returns, collect_return_series
from barloom.operators.joins import HotKeys
from barloom.operators.summary import summarize_daily, percent_diff
from barloom.sources.watchlists import explode_watchlists
from barloom.workspace import materialize

MIN_COMMON_DAYS = 20
SYMBOLS_PER_BLOCK = 64

# Each member row fans out to its symbol's full daily history, so keep the per-task limit low.
_MEMBERS_PER_TASK = 1_000


def join_members(members: DataFrame, symbol_data: DataFrame) -> DataFrame:
    """Join watchlist members to per-symbol data, salting hot symbols to reduce skew."""
    hot_keys = HotKeys.find(members, ["symbol"], _MEMBERS_PER_TASK)
    return hot_keys.join(members, symbol_data, spread_by="list_id")


def summarize_watchlist_days(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute volume, gainer and loser counts, and the top performer per watchlist and day."""
    daily = summarize_daily(bars).select(
        "symbol", "trade_date", "total_volume", percent_diff()
    )
    change = F.col("percent_diff")
    sort_key = F.when(change.isNotNull(), F.struct(-change, "symbol"))
    return (
        join_members(explode_watchlists(watchlists), daily)
        .groupBy("list_id", "trade_date")
        .agg(
            F.count("*").alias("traded_symbols"),
            F.sum("total_volume").alias("total_volume"),
            F.count_if(change > 0).alias("risers"),
            F.count_if(change < 0).alias("fallers"),
            F.min_by("symbol", sort_key).alias("best_symbol"),
        )
    )


def _deviations(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Mean-center each row over the days selected by ``mask``; constant values yield exactly 0."""
    shifted = values - np.take_along_axis(
        values, mask.argmax(axis=1, keepdims=True), axis=1
    )
    return np.where(
        mask, shifted - shifted.mean(axis=1, where=mask, keepdims=True), 0.0
    )


def _correlate_tile(tile: pa.Table, min_days: int) -> pa.Table:
    """Compute pairwise symbol correlations within one block or between two blocks."""
    tile = tile.sort_by("symbol")
    returns = build_returns_matrix(tile, missing=np.nan)
    idx_a, idx_b = np.triu_indices(tile.num_rows, k=1)
    block = tile["block"].to_numpy()
    is_within_block = tile["low_block"][0] == tile["high_block"][0]
    has_return = (~np.isnan(returns)).astype(float)
    common_days = (has_return @ has_return.T)[idx_a, idx_b]
    pair_mask = (is_within_block | (block[idx_a] != block[idx_b])) & (
        common_days >= min_days
    )
    idx_a, idx_b = idx_a[pair_mask], idx_b[pair_mask]

    day_mask = ~np.isnan(returns[idx_a] + returns[idx_b])
    dev_a = _deviations(returns[idx_a], day_mask)
    dev_b = _deviations(returns[idx_b], day_mask)
    denominator = np.sqrt((dev_a * dev_a).sum(axis=1) * (dev_b * dev_b).sum(axis=1))
    correlation = (dev_a * dev_b).sum(axis=1) / np.where(
        denominator > 0, denominator, 1.0
    )
    return pa.table(
        {
            "symbol_a": tile["symbol"].take(idx_a),
            "symbol_b": tile["symbol"].take(idx_b),
            "common_days": day_mask.sum(axis=1),
            "correlation": pa.array(correlation.clip(-1, 1), mask=denominator == 0),
        }
    )


def _correlations_by_list(
    bars: DataFrame, watchlists: DataFrame, min_days: int, block_size: int
) -> DataFrame:
    """Compute one correlation per watchlist and symbol pair.

    Large watchlists are hash-partitioned into blocks, and each pair of blocks forms a tile that one
    task processes. Return series are shuffled once per member and block, not once per symbol pair.
    """
    return_series = collect_return_series(daily_returns(bars), min_days)
    members = explode_watchlists(watchlists).filter(F.col("list_size") > 1)
    num_blocks = F.ceil(F.col("list_size") / block_size)
    tiles = (
        join_members(members, return_series)
        .withColumn("block", F.pmod(F.xxhash64("symbol"), num_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
    )
    return tiles.groupBy("list_id", "low_block", "high_block").applyInArrow(
        lambda tile: _correlate_tile(tile, min_days),
        "symbol_a string, symbol_b string, common_days long, correlation double",
    )


def compute_correlations(
    bars: DataFrame,
    watchlists: DataFrame,
    min_days: int = MIN_COMMON_DAYS,
    block_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Correlate daily returns over common trading days for symbols that share a watchlist."""
    correlations = _correlations_by_list(bars, watchlists, min_days, block_size)
    return correlations.groupBy("symbol_a", "symbol_b").agg(
        F.max("common_days").alias("common_days"),
        F.max("correlation").alias("correlation"),
    )


def co_movement_groups(
    bars: DataFrame, watchlists: DataFrame, min_correlation: float = 0.6
) -> DataFrame:
    """Group watchlist symbols into connected components of strongly correlated pairs."""
    correlations = _correlations_by_list(
        bars, watchlists, MIN_COMMON_DAYS, SYMBOLS_PER_BLOCK
    )
    correlated_pairs = correlations.filter(F.col("correlation") >= min_correlation)
    edges = materialize(correlated_pairs.select("symbol_a", "symbol_b").distinct())

    endpoints = edges.select(F.explode(F.array("symbol_a", "symbol_b")).alias("symbol"))
    degrees = endpoints.groupBy("symbol").agg(F.count("*").alias("link_count"))
    members = connected_components(edges, "symbol_a", "symbol_b").toDF(
        "symbol", "group_symbol"
    )
    sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    with_sizes = HotKeys.find(members, ["group_symbol"]).join(
        members, sizes, spread_by="symbol"
    )
    with_degrees = with_sizes.join(degrees, "symbol")
    return with_degrees.select("symbol", "group_symbol", "group_size", "link_count")
