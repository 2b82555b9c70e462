"""Prune a large table to the days or keys present in a small one, without shuffling it.

A single min-to-max date range would prune poorly, because a failed download leaves a bar in 1970.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import day_of, within_days

MAX_RANGES = 16
KEY_SLOTS = 1 << 22


def collect_distinct_days(rows: DataFrame, time_col: str) -> list[date]:
    """Return the sorted distinct calendar days in ``time_col``, ignoring nulls."""
    days = rows.filter(F.col(time_col).isNotNull()).select(day_of(time_col)).distinct()
    return sorted(row[0] for row in days.collect())


def build_day_ranges(
    days: Sequence[date], max_ranges: int = MAX_RANGES
) -> list[tuple[date, date]]:
    """Cover the sorted days with up to ``max_ranges`` inclusive ranges, split at the widest gaps."""
    gaps = [
        (before, after) for before, after in pairwise(days) if (after - before).days > 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    starts = [*days[:1], *[after for _, after in widest_gaps]]
    ends = [*[before for before, _ in widest_gaps], *days[-1:]]
    return list(zip(starts, ends))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def prune_by_day_ranges(rows: DataFrame, other: DataFrame, time_col: str) -> DataFrame:
    """Filter ``rows`` to the days present in ``other``; some days in between may also be kept."""
    ranges = build_day_ranges(collect_distinct_days(other, time_col))
    return rows.filter(
        any_of(within_days(time_col, start, end) for start, end in ranges)
    )


def around_keys_of(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Filter ``rows`` to the keys in ``other``, plus a few false positives from hash collisions.

    Only occupied hash slots are broadcast: at most ``KEY_SLOTS``, however large ``other`` is.
    """
    slot = F.pmod(F.xxhash64(*key), F.lit(KEY_SLOTS))
    occupied_slots = F.broadcast(other.select(slot.alias("_slot")).distinct())
    return rows.join(occupied_slots, slot == F.col("_slot"), "left_semi")
