"""Detect swing points: peaks and troughs confirmed by a minimum percentage reversal.

Detection is a sequential scan whose state is one candidate extreme and its direction. Long
histories are split into fixed-size segments whose initial state is not known in advance. However,
the first bar to change any state must be a new high or low of the segment, and from that bar on the
scan is independent of earlier history. Each segment therefore precomputes the final state for each
such entry point. These small transition tables are chained per symbol, and all segments are then
scanned in parallel from their actual initial states. Each scan step processes a whole leg (one rise
or fall) with vectorized operations.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.prices import from_ticks, to_ticks
from barloom.functions.series import build_symbol_table
from barloom.operators.segments import SEGMENT_KEY, SegmentPlan
from barloom.schema import KEY_COLUMNS
from barloom.workspace import materialize

UP, DOWN = 1, -1

# Number of bars initially searched for a reversal; the window grows until one is found.
_INITIAL_LOOKAHEAD = 128

_POINT_SCHEMA = "symbol string, bar_time timestamp_ntz, ticks long, direction long"
_CANDIDATE_SCHEMA = f"{_POINT_SCHEMA}, segment long"

Candidate = tuple[int, int]


def _next_direction(direction: int, level: int, price: int, reversal_pct: int) -> int:
    """Return the new direction if ``price`` replaces the candidate at ``level``, otherwise 0."""
    signed_change = direction * (price - level)
    if signed_change > 0:
        return direction
    return -direction if -signed_change * 100 >= level * reversal_pct else 0


def _find_leg_end(
    prices: np.ndarray, candidate: Candidate, reversal_pct: int
) -> tuple[int, int | None]:
    """Return the indices of the leg's extreme and its confirming bar (``None`` if unconfirmed)."""
    start, direction = candidate
    lookahead = _INITIAL_LOOKAHEAD
    while True:
        signed_prices = direction * prices[start : start + lookahead]
        cummax = np.maximum.accumulate(signed_prices)
        reversal_offset = (
            (cummax - signed_prices) * 100 >= cummax * (direction * reversal_pct)
        ).argmax()
        if reversal_offset:
            return (
                start + signed_prices[:reversal_offset].argmax(),
                start + reversal_offset,
            )
        if start + lookahead >= len(prices):
            return start + signed_prices.argmax(), None
        lookahead *= 4


def _find_entry_points(
    prices: np.ndarray, reversal_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find new highs and lows until their range is wide enough to replace any initial state."""
    highs = np.maximum.accumulate(prices)
    lows = np.minimum.accumulate(prices)
    end = np.count_nonzero((highs - lows) * 100 < highs * reversal_pct) + 1
    is_new_extreme = (
        np.diff(np.column_stack([highs, lows])[:end], axis=0, prepend=0) != 0
    )
    indices, sides = np.nonzero(is_new_extreme)
    return indices, np.array([UP, DOWN])[sides]


def _compute_segment_transitions(group: pa.Table, reversal_pct: int) -> pa.Table:
    """Return a segment's entry points in time order, each with its resulting final candidate."""
    group = group.sort_by("bar_time")
    prices = group["ticks"].to_numpy()
    end_state_cache: dict[Candidate, Candidate] = {}

    def resolve_end_state(candidate: Candidate) -> Candidate:
        visited = []
        while candidate not in end_state_cache:
            visited.append(candidate)
            extreme_idx, confirmation_idx = _find_leg_end(
                prices, candidate, reversal_pct
            )
            if confirmation_idx is None:
                end_state_cache[candidate] = (extreme_idx, candidate[1])
            else:
                candidate = (confirmation_idx, -candidate[1])
        end_state_cache.update(dict.fromkeys(visited, end_state_cache[candidate]))
        return end_state_cache[candidate]

    indices, directions = _find_entry_points(prices, reversal_pct)
    end_states = np.zeros((len(indices), 2), np.int64)
    while (unresolved := end_states[:, 1] == 0).any():
        entry = (indices[unresolved][0], directions[unresolved][0])
        # Entry points leading to the same extreme share an end state.
        same_leg = (directions == entry[1]) & (
            indices <= _find_leg_end(prices, entry, reversal_pct)[0]
        )
        end_states[unresolved & same_leg] = resolve_end_state(entry)

    # Deduplicate consecutive entries with the same direction and end state, keeping the last.
    keep_mask = np.diff(
        np.column_stack([directions, end_states]), axis=0, append=0
    ).any(axis=1)
    end_bars = group.take(end_states[keep_mask, 0])
    return build_symbol_table(
        group,
        **{name: end_bars[name] for name in ("segment", "bar_time", "ticks")},
        direction=end_states[keep_mask, 1],
        entry_no=np.flatnonzero(keep_mask),
        entry_ticks=prices[indices[keep_mask]],
        entry_direction=directions[keep_mask],
    )


def _propagate_candidates(transitions: pa.Table, reversal_pct: int) -> pa.Table:
    """Return the initial candidate for each of a symbol's segments after the first."""
    initial_states = []
    state = {"direction": UP, "ticks": 0}
    sorted_rows = transitions.sort_by(
        [("segment", "ascending"), ("entry_no", "ascending")]
    ).to_pylist()
    for segment, segment_rows in groupby(sorted_rows, key=lambda row: row["segment"]):
        initial_states.append({**state, "segment": segment})
        for row in segment_rows:
            direction = _next_direction(
                state["direction"], state["ticks"], row["entry_ticks"], reversal_pct
            )
            if direction == row["entry_direction"]:
                state = row
                break
    candidates = pa.Table.from_pylist(initial_states[1:], transitions.schema)
    return candidates.drop_columns(["entry_no", "entry_ticks", "entry_direction"])


def _find_confirmed_swings(group: pa.Table, reversal_pct: int) -> pa.Table:
    """Scan a segment for swings, starting at the symbol's first bar or the propagated candidate."""
    group = group.sort_by("bar_time")
    prices, swings = group["ticks"].to_numpy(), []
    candidate = (0, group["direction"][0].as_py())
    while None not in (leg := _find_leg_end(prices, candidate, reversal_pct)):
        swings.append((*leg, candidate[1]))
        candidate = (leg[1], -candidate[1])
    extremes, confirmations, directions = (
        np.array(swings, np.int64).reshape(-1, 3).T.copy()
    )
    return build_symbol_table(
        group,
        bar_time=group["bar_time"].take(extremes),
        ticks=prices[extremes],
        direction=directions,
        confirmed_at=group["bar_time"].take(confirmations),
    )


def swing_points(
    bars: DataFrame, segments: SegmentPlan | None = None, reversal_pct: int = 3
) -> DataFrame:
    """Return each symbol's alternating peaks and troughs with their confirmation times."""
    if reversal_pct < 1:
        raise ValueError("A reversal must be of at least one percent.")
    segments = segments or SegmentPlan.plan(bars)
    bars = bars.select(
        *KEY_COLUMNS,
        to_ticks("close_price").alias("ticks"),
        F.lit(UP).alias("direction"),
    )
    segmented_bars = segments.short(bars).drop("is_lead_in")
    if segments.any_long:
        long_histories = materialize(segments.long(bars).drop("is_lead_in"))
        transitions = long_histories.groupBy(*SEGMENT_KEY).applyInArrow(
            lambda group: _compute_segment_transitions(group, reversal_pct),
            f"{_CANDIDATE_SCHEMA}, entry_no long, entry_ticks long, entry_direction long",
        )
        initial_states = transitions.groupBy("symbol").applyInArrow(
            lambda group: _propagate_candidates(group, reversal_pct), _CANDIDATE_SCHEMA
        )
        segmented_bars = segmented_bars.unionByName(long_histories).unionByName(
            initial_states
        )

    swings = segmented_bars.groupBy(*SEGMENT_KEY).applyInArrow(
        lambda group: _find_confirmed_swings(group, reversal_pct),
        f"{_POINT_SCHEMA}, confirmed_at timestamp_ntz",
    )
    return swings.select(
        *KEY_COLUMNS,
        from_ticks(F.col("ticks")).alias("close_price"),
        F.when(F.col("direction") == UP, "peak")
        .otherwise("trough")
        .alias("swing_kind"),
        "confirmed_at",
    )
