"""Deduplication strategies that turn raw rows, including duplicates and revisions, into bars.

Each uses an aggregation, so duplicates are combined map-side before the shuffle. Rows already
partitioned by ``Segments.gather`` need no shuffle and retain their ``trade_date``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import day_of
from barloom.schema import BAR_COLUMNS, KEY_COLUMNS, VALUE_COLUMNS


def has_key() -> Column:
    """Return a predicate that is true when ``symbol`` and ``bar_time`` are both non-null."""
    return F.col("symbol").isNotNull() & F.col("bar_time").isNotNull()


def get_rows_missing_key(rows: DataFrame) -> DataFrame:
    """Return rows with a null key column, which should be quarantined."""
    return rows.filter(~has_key())


def bar_key_columns(rows: DataFrame) -> list[str]:
    """Return the bar key columns, plus the date and block partition columns if present."""
    return [
        name for name in (*KEY_COLUMNS, "trade_date", "_block") if name in rows.columns
    ]


def deduplicate_bars(rows: DataFrame) -> DataFrame:
    """Drop exact duplicates, keeping every distinct revision of a bar."""
    return (
        rows.filter(has_key()).select(*bar_key_columns(rows), *VALUE_COLUMNS).distinct()
    )


def union_with_new_flag(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union the bar columns of both inputs, flagging incoming rows with ``is_new``."""
    return existing.select(*BAR_COLUMNS, F.lit(False).alias("is_new")).unionByName(
        incoming.select(*BAR_COLUMNS, F.lit(True).alias("is_new"))
    )


def unique_marked_bars(rows: DataFrame) -> DataFrame:
    """Deduplicate ``union_with_new_flag`` output; ``is_new`` marks previously unseen bars."""
    groups = rows.filter(has_key()).groupBy(*bar_key_columns(rows), *VALUE_COLUMNS)
    return groups.agg(F.bool_and("is_new").alias("is_new"))


def newest(
    columns: Iterable[str], where: Column | None = None, prefix: str = ""
) -> list[Column]:
    """Build aggregates that select each column, including nulls, from a group's latest row.

    Rows with equal ``arrival_id`` are duplicates, so all values come from the same row. Aggregating
    each column separately preserves hash aggregation and lets Spark prune unused columns.
    ``where`` filters the candidate rows within each group.
    """
    sort_key = (
        F.col("arrival_id") if where is None else F.when(where, F.col("arrival_id"))
    )
    return [F.max_by(name, sort_key).alias(prefix + name) for name in columns]


def latest_bars(rows: DataFrame, *extra: Column) -> DataFrame:
    """Return the latest bar by ``arrival_id`` per symbol and time. ``extra`` adds aggregates."""
    return (
        rows.filter(has_key())
        .groupBy(*bar_key_columns(rows))
        .agg(
            *newest(VALUE_COLUMNS),
            F.max("arrival_id").alias("arrival_id"),
            *newest(["loaded_at"]),
            *extra,
        )
    )


def get_priced_bars(rows: DataFrame) -> DataFrame:
    """Return the latest bars, filtered to those with a positive close."""
    return latest_bars(rows).filter(F.col("close_price") > 0)


def get_traded_bars(rows: DataFrame) -> DataFrame:
    """Return the latest bars, filtered to those with a positive volume."""
    return latest_bars(rows).filter(F.col("volume") > 0)


def get_latest_monthly_bars(rows: DataFrame) -> DataFrame:
    """Return the latest bar for each symbol and ``month_start``.

    An incomplete month is timestamped with its most recent day, so rows are ranked by
    ``bar_time``, with ``arrival_id`` as the tiebreaker.
    """
    month = F.trunc(day_of("bar_time"), "month").alias("month_start")
    latest_bar = F.max(F.struct("bar_time", "arrival_id", *VALUE_COLUMNS)).alias("bar")
    monthly_bars = rows.filter(has_key()).groupBy("symbol", month).agg(latest_bar)
    return monthly_bars.select("symbol", "month_start", "bar.*")
