"""Strict parsing of individual CSV lines and their timestamps.

``from_csv`` is permissive: it closes unterminated quotes, rounds long decimals and hides the
original field count. Validating a line therefore requires the raw text.

Arguments and results are SQL expressions, so a catalog view can apply the same rule as a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

BYTE_ORDER_MARK = "\ufeff"
MARKET_UTC_OFFSET_MINUTES = 180

PRICE_PATTERN = "-?[0-9]{1,5}(?:[.][0-9]{1,4})?"
VOLUME_PATTERN = "-?[0-9]{1,18}"

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_OFFSET = "[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"

# Quantifiers are possessive, so a long malformed line causes neither backtracking nor recursion.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'

# A chain of SELECT lists, each applied to the result of the previous one.
Steps = Sequence[Sequence[str]]


def apply_steps(df: DataFrame, steps: Steps) -> DataFrame:
    """Apply the projection steps to a DataFrame in order."""
    for columns in steps:
        df = df.selectExpr(*columns)
    return df


def steps_as_query(table: str, steps: Steps) -> str:
    """Build a nested SQL query that applies the projection steps to a catalog table."""
    for columns in steps:
        table = f"(SELECT {', '.join(columns)} FROM {table})"
    return table


def pushdown_barrier(alias: str, expr: str) -> str:
    """Wrap an expression in a single-row generator to block predicate pushdown.

    The optimizer pushes a filter below a projection by inlining the projected expression at
    every reference. It does not do so across a generator, so costly parsing runs once per line.
    """
    return f"explode(array({expr})) AS {alias}"


def matches(text: str, pattern: str) -> str:
    """Check that the whole text matches; unlike ``$``, this allows no trailing line break."""
    return rf"rlike({text}, r'\A(?:{pattern})\z')"


def is_blank(line: str) -> str:
    """Check whether a line is empty or contains only spaces."""
    return f"(trim({line}) = '')"


def empty_or_matches(field: str, pattern: str) -> str:
    """Check whether an optional field is null, is empty or matches the pattern."""
    return f"({field} IS NULL OR {matches(field, f'(?:{pattern})?')})"


def split_record(line: str) -> str:
    """Split a CSV record into untrimmed fields, or return null if a quote is unterminated.

    A quote opens only at the start of a field, and a doubled quote inside is an escaped quote.
    Nearly all lines have no quotes and use a plain split as a fast path.
    """
    quoted_pattern = rf"""r'(?s)\A"({_QUOTED_TEXT})"(.*)'"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {matches(line, f"{_FIELD}(?:,{_FIELD})*+")} THEN transform(
            regexp_extract_all(',' || {line}, r',({_FIELD})', 1),
            field -> if(NOT startswith(field, '"'), field,
                replace(regexp_extract(field, {quoted_pattern}, 1), '""', '"')
                    || regexp_extract(field, {quoted_pattern}, 2)))
        END"""


def _parse_as(text: str, pattern: str) -> str:
    return (
        f"CASE WHEN {matches(text, pattern)} THEN try_cast({text} AS timestamp_ntz) END"
    )


def parse_clock_time(text: str) -> str:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp, or return null if invalid."""
    return _parse_as(text, f"{_DATE} {_CLOCK}")


def parse_bare_date(text: str) -> str:
    """Parse a strict ``yyyy-MM-dd`` date as a midnight timestamp, or return null if invalid."""
    return _parse_as(text, _DATE)


def parse_offset_time(text: str, market_offset: int = MARKET_UTC_OFFSET_MINUTES) -> str:
    """Parse a value like ``2024-03-22T06:30:00.000+00:00`` to market time, or null if invalid."""
    hours, minutes = (
        f"try_cast(substr({text}, {start}, 2) AS int)" for start in (25, 28)
    )
    offset = f"if(substr({text}, 24, 1) = '-', -1, 1) * ({hours} * 60 + {minutes})"
    return f"""CASE WHEN {matches(text, f"{_DATE}T{_CLOCK}[.][0-9]{{3}}{_OFFSET}")}
        THEN try_cast(substr({text}, 1, 23) AS timestamp_ntz)
            + INTERVAL 1 MINUTE * ({market_offset} - {offset})
        END"""


def parse_bar_time(text: str) -> str:
    """Parse a timestamp in any of the three formats used by raw files, or return null."""
    return f"coalesce({parse_clock_time(text)}, {parse_bare_date(text)}, {parse_offset_time(text)})"
