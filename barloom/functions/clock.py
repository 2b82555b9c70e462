"""Date and time expressions that are independent of the session time zone.

Bar times are wall-clock timestamps (``timestamp_ntz``). ``date_format``, ``date_trunc`` and
``unix_timestamp`` convert them through the session time zone, which shifts any time that falls in
a daylight saving gap. These expressions avoid that conversion. For a time-zone-aware
``timestamp``, dates and labels still follow the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MINUTES_PER_DAY = 1440

# Run directories are named like 2024_03_16__02_00_00.
RUN_STAMP_FORMAT = "%Y_%m_%d__%H_%M_%S"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def time_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, treating a date as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.expr("INTERVAL 1 MINUTE") * count


def seconds(count: Column | int) -> Column:
    """Return an interval of ``count`` seconds."""
    return F.expr("INTERVAL 1 SECOND") * count


def day_of(time: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(time).cast("date")


def format_date(time: Column | str) -> Column:
    """Format a timestamp's date as ``yyyy-MM-dd``."""
    return day_of(time).cast("string")


def time_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(time.cast("string"), ".", 1)


def run_stamp(time: Column) -> Column:
    """Format a timestamp for use in a run directory name."""
    return F.translate(F.replace(time_text(time), F.lit(" "), F.lit("__")), "-:", "__")


def interval_label(time: Column, half_width_minutes: int) -> Column:
    """The span around a time, such as ``2024-01-01 23:45:00 - 00:15:00``; null for null."""
    half_width = minutes(half_width_minutes)
    end_label = F.substring_index(time_text(time + half_width), " ", -1)
    return F.concat(time_text(time - half_width), F.lit(" - "), end_label)


def slot_minute(time: Column | str, width_minutes: Column | int) -> Column:
    """Return the minute of the day at which the timestamp's midnight-aligned slot starts."""
    minute_of_day = F.hour(time) * 60 + F.minute(time)
    return minute_of_day - minute_of_day % width_minutes


def slot_start(time: Column | str, width_minutes: Column | int) -> Column:
    """Truncate a timestamp to the start of its midnight-aligned slot."""
    return day_of(time).cast("timestamp_ntz") + minutes(
        slot_minute(time, width_minutes)
    )


def explode_periods(day: Column, grains: Iterable[str]) -> Column:
    """Generate one ``(grain, period_start)`` row per grain: day, week, month, quarter or year."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            (day if grain == "day" else F.trunc(day, grain)).alias("period_start"),
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))


def within_days(time: Column | str, start_date: date, end_date: date) -> Column:
    """Build an inclusive date range filter on ``time`` that supports predicate pushdown."""
    time = _to_column(time)
    return (time >= time_literal(start_date)) & (
        time < time_literal(end_date) + F.lit(timedelta(days=1))
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, rounded down."""
    elapsed = _to_column(end) - _to_column(start)
    truncated_seconds = elapsed.cast("bigint")
    return truncated_seconds - (seconds(truncated_seconds) > elapsed).cast("bigint")


def epoch_seconds(time: Column | str) -> Column:
    """Return whole seconds since the Unix epoch, interpreting the wall-clock time as UTC."""
    return seconds_between(time_literal(EPOCH), time)


def from_epoch_seconds(count: Column) -> Column:
    """Convert seconds since the Unix epoch to a ``timestamp_ntz`` in UTC."""
    return time_literal(EPOCH) + seconds(count)
