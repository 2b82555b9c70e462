"""Outlier-robust volatility using iterative sigma clipping of log returns.

A symbol that fits in one segment is clipped to convergence in a single task. For longer histories,
each segment keeps its most extreme returns individually and aggregates the rest into one cell (a
bin of summary statistics). Clipping runs on those cells and rescans the returns only when a bound
falls inside a cell. Every scan completes at least one iteration, and every iteration is exact.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.prices import price_ratio
from barloom.functions.series import build_symbol_table
from barloom.operators.segments import SEGMENT_KEY, SegmentPlan, segment_window
from barloom.schema import KEY_COLUMNS
from barloom.workspace import materialize

CELLS_PER_SYMBOL = 100_000

_CELL_COLUMNS = ("size", "mean", "squares", "low", "high")
_RESULT_COLUMNS = ("symbol", "move_count", "kept_count", "rounds", "volatility")
_STATE_SCHEMA = (
    "symbol string, move_count long, last_segment long, rounds long, "
    "kept_count long, volatility double, floor double, ceiling double, is_done boolean"
)


def _sigma_clip(cells: np.ndarray, sigmas: float, rounds: int) -> dict:
    """Clip ``cells`` (one row per ``_CELL_COLUMNS`` entry) until converged or a bound splits a cell."""
    while True:
        size, mean, squared_deviations, low, high = cells
        count = size.sum()
        overall_mean = (size * mean).sum() / count
        total_sum_squares = (
            squared_deviations.sum() + (size * (mean - overall_mean) ** 2).sum()
        )
        is_constant = low.min() == high.max()
        stddev = 0.0 if is_constant else math.sqrt(total_sum_squares / (count - 1))
        lower_bound = max(low.min(), overall_mean - sigmas * stddev)
        upper_bound = min(high.max(), overall_mean + sigmas * stddev)
        inside = (low >= lower_bound) & (high <= upper_bound)
        outside = (high < lower_bound) | (low > upper_bound)
        has_converged = bool(is_constant or inside.all())
        rounds += not has_converged
        if has_converged or not (inside | outside).all():
            return {
                "rounds": [rounds],
                "kept_count": [int(count)],
                "volatility": [stddev],
                "floor": [lower_bound],
                "ceiling": [upper_bound],
                "is_done": [has_converged],
            }
        cells = cells[:, inside]


def _log_returns(closes: DataFrame) -> DataFrame:
    ratio = price_ratio("close_price", F.lag("close_price").over(segment_window()))
    return closes.select(*SEGMENT_KEY, F.log(ratio).alias("move")).filter(
        F.col("move").isNotNull()
    )


def _clip_short_histories(returns: DataFrame, sigmas: float) -> DataFrame:
    def clip_group(group: pa.Table) -> pa.Table:
        values = group["move"].to_numpy()
        cells = np.array(
            [np.ones_like(values), values, np.zeros_like(values), values, values]
        )
        result = _sigma_clip(cells, sigmas, rounds=0)
        return build_symbol_table(
            group, move_count=[len(values)], last_segment=[0], **result
        )

    return returns.groupBy(*SEGMENT_KEY).applyInArrow(clip_group, _STATE_SCHEMA)


def _summarize_cells(
    returns: DataFrame, state: DataFrame, cells_per_symbol: int
) -> DataFrame:
    """Aggregate the returns within each unconverged symbol's clipping bounds into cells."""
    bounds = state.withColumn(
        "segment", F.explode(F.sequence(F.lit(0), "last_segment"))
    )
    log_return = F.col("move")
    inliers = returns.join(bounds, list(SEGMENT_KEY)).filter(
        log_return.between(F.col("floor"), F.col("ceiling"))
    )

    window = Window.partitionBy(*SEGMENT_KEY)
    rank_asc = F.row_number().over(window.orderBy(log_return))
    rank_desc = F.count("*").over(window) - rank_asc + 1
    tail_size = cells_per_symbol / 2 / (F.col("last_segment") + 1)
    return (
        inliers.withColumn(
            "extreme", F.when(F.least(rank_asc, rank_desc) <= tail_size, log_return)
        )
        .groupBy("symbol", "move_count", "last_segment", "rounds", "extreme")
        .agg(
            F.count("*").cast("double").alias("size"),
            F.avg(log_return).alias("mean"),
            (F.var_pop(log_return) * F.count("*")).alias("squares"),
            F.min(log_return).alias("low"),
            F.max(log_return).alias("high"),
        )
    )


def _clip_long_histories(
    returns: DataFrame, sigmas: float, cells_per_symbol: int
) -> list[DataFrame]:
    def clip_group(group: pa.Table) -> pa.Table:
        cells = np.array([group[name].to_numpy() for name in _CELL_COLUMNS])
        passthrough = {name: group[name][:1] for name in ("move_count", "last_segment")}
        return build_symbol_table(
            group,
            **passthrough,
            **_sigma_clip(cells, sigmas, group["rounds"][0].as_py()),
        )

    state = returns.groupBy("symbol").agg(
        F.count("*").alias("move_count"),
        F.max("segment").alias("last_segment"),
        F.lit(0).alias("rounds"),
        F.min("move").alias("floor"),
        F.max("move").alias("ceiling"),
    )
    converged_states = []
    while not converged_states or not state.isEmpty():
        cells = _summarize_cells(returns, state, cells_per_symbol)
        state = materialize(
            cells.groupBy("symbol").applyInArrow(clip_group, _STATE_SCHEMA)
        )
        converged_states.append(state.filter("is_done"))
        state = state.filter(~F.col("is_done"))
    return converged_states


def clipped_volatility(
    bars: DataFrame,
    segments: SegmentPlan | None = None,
    sigmas: float = 4.0,
    min_moves: int = 20,
    cells_per_symbol: int = CELLS_PER_SYMBOL,
) -> DataFrame:
    """Compute each symbol's standard deviation of bar-to-bar log returns after sigma clipping.

    ``rounds`` counts the iterations that dropped returns over ``sigmas`` deviations from the mean.
    """
    if sigmas < 1:
        raise ValueError(
            "Clipping at less than one deviation could discard every move."
        )
    segments = segments or SegmentPlan.plan(bars)
    closes = bars.select(*KEY_COLUMNS, "close_price")
    results = [_clip_short_histories(_log_returns(segments.short(closes)), sigmas)]
    if segments.any_long:
        returns = materialize(_log_returns(segments.long(closes, lead_in=1)))
        results += _clip_long_histories(returns, sigmas, cells_per_symbol)
    symbol_stats = reduce(DataFrame.unionByName, results).filter(
        F.col("move_count") >= min_moves
    )
    return symbol_stats.withColumn("rounds", F.col("rounds").cast("int")).select(
        *_RESULT_COLUMNS
    )
