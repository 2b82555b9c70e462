"""Provider replies: one CSV payload per request, newest bar first, without a symbol column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.clock import from_epoch_seconds
from barloom.functions.csv_text import (
    pushdown_barrier,
    parse_bare_date,
    parse_clock_time,
)
from barloom.operators.joins import HotKeys
from barloom.schema import VALUE_COLUMNS
from barloom.sources.settings import MONTHLY
from barloom.sources.watchlists import watched_symbols

INTRADAY_ROUTE = "intraday"
MONTHLY_ROUTE = "monthly"
SKIPPED_ROUTE = "skipped"

REPLY_FIELDS = ("bar_time", *VALUE_COLUMNS)
LINES_PER_PIECE = 2_000

# A reply can be hundreds of kilobytes, so the hot key threshold is low.
_REPLIES_PER_TASK = 200

_REPLY_METADATA_COLUMNS = ("reply_id", "symbol", "fetched_at", "route")


def read_reply_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read replies downloaded to ``mode=<mode>/symbol=<symbol>/<epoch seconds>.csv``.

    ``reply_id`` is a hash of those three path components, so it is stable if the directory moves.
    """
    reader = spark.read.schema("value string, mode string, symbol string")
    raw_df = reader.text(input_dir, wholetext=True, pathGlobFilter="[0-9]*.csv")
    file_name = F.col("_metadata.file_name")
    return raw_df.select(
        F.xxhash64("mode", "symbol", file_name).alias("reply_id"),
        "symbol",
        F.col("mode").alias("load_mode"),
        from_epoch_seconds(
            F.regexp_extract(file_name, "[0-9]+", 0).cast("bigint")
        ).alias("fetched_at"),
        F.col("value").alias("reply_text"),
    )


def route_replies(
    replies: DataFrame, watchlists: DataFrame, routes: Sequence[str] | None = None
) -> DataFrame:
    """Assign each reply a ``route`` by load mode, or skip it if its symbol is on no watchlist.

    Skipped replies get a null ``reply_text``. If ``routes`` is given, only those are returned.
    """
    symbols = watched_symbols(watchlists).withColumn("is_watched", F.lit(True))
    hot_keys = HotKeys.find(replies, ["symbol"], _REPLIES_PER_TASK)
    route = (
        F.when(F.col("is_watched").isNull(), SKIPPED_ROUTE)
        .when(F.col("load_mode").rlike(rf"(?i)\A{MONTHLY}\z"), MONTHLY_ROUTE)
        .otherwise(INTRADAY_ROUTE)
    )
    routed_df = hot_keys.join(
        replies, symbols, spread_by="reply_id", how="left"
    ).withColumn("route", route)
    reply_text = F.when(F.col("is_watched"), F.col("reply_text")).alias("reply_text")
    routed_df = routed_df.select(*_REPLY_METADATA_COLUMNS, reply_text)
    return (
        routed_df if routes is None else routed_df.filter(F.col("route").isin(*routes))
    )


def _split_into_unique_chunks(routed_df: DataFrame) -> DataFrame:
    """Split replies into line chunks and deduplicate. The shuffle also distributes long replies."""
    text = F.replace(F.coalesce("reply_text", F.lit("")), F.lit("\r\n"), F.lit("\n"))
    split_df = routed_df.select(
        *_REPLY_METADATA_COLUMNS, F.split(text, "\n").alias("lines")
    )
    data_line_count = F.size(F.array_remove("lines", "")) - (
        F.col("lines")[0] != ""
    ).cast("int")
    chunk_starts = F.sequence(F.lit(1), F.size("lines"), F.lit(LINES_PER_PIECE))
    return (
        split_df.withColumn("data_lines", data_line_count)
        .withColumn("first_line_no", F.explode(chunk_starts))
        .withColumn("lines", F.slice("lines", "first_line_no", LINES_PER_PIECE))
        .dropDuplicates(["reply_id", "first_line_no"])
    )


def parse_reply_lines(routed_df: DataFrame) -> DataFrame:
    """Explode deduplicated replies into non-empty data lines, always including line 1.

    ``bar_time`` is set only on valid lines: those after the header that have six fields and start
    with a valid time in their route's format. ``data_lines`` is the reply's data line count.
    """
    lines = (
        _split_into_unique_chunks(routed_df)
        .select("*", F.posexplode("lines").alias("position", "line"))
        .withColumn("line_no", F.col("first_line_no") + F.col("position"))
        .filter((F.col("line_no") == 1) | (F.col("line") != ""))
    )
    first_field = "substring_index(line, ',', 1)"
    time_expr = f"if(route = '{MONTHLY_ROUTE}', {parse_bare_date(first_field)}, {parse_clock_time(first_field)})"
    comma_count = "octet_length(line) - octet_length(replace(line, ','))"
    is_well_formed = f"line_no > 1 AND {comma_count} = {len(REPLY_FIELDS) - 1}"
    bar_time = pushdown_barrier("bar_time", f"if({is_well_formed}, {time_expr}, NULL)")
    return lines.selectExpr(
        *_REPLY_METADATA_COLUMNS, "data_lines", "line_no", "line", bar_time
    )


def split_line_fields(line: Column) -> list[Column]:
    """Split a valid line into six string columns named as in the bar schema."""
    fields = F.split(line, ",")
    return [F.get(fields, i).alias(name) for i, name in enumerate(REPLY_FIELDS)]
