"""Parse landed CSV lines into typed bars, record rejection reasons, and build a file manifest.

The input has one ``(file_name, byte_offset, line_text)`` row per line, as returned by
``read_lines``. The first line of a file is always treated as its header, regardless of content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import from_epoch_seconds, run_stamp
from barloom.functions.csv_text import (
    BYTE_ORDER_MARK,
    apply_steps,
    pushdown_barrier,
    is_blank,
    split_record,
)
from barloom.operators.joins import HotKeys
from barloom.operators.ordering import with_preceding_total
from barloom.schema import BAR_COLUMNS, CSV_HEADER
from barloom.sinks.table import StoredTable
from barloom.sources.bar_text import INTRADAY, MONTHLY, build_line_parsing_steps
from barloom.workspace import materialize

LINE_POSITION_COLUMNS = ("file_name", "byte_offset")
TEXT_COLUMNS = tuple(
    f"{name}_text"
    for name in ("time", "open", "high", "low", "close", "volume", "symbol")
)

# Standard file names follow the pattern <load time in epoch seconds>_<symbol>.csv.
_FILE_NAME_PATTERN = r"(?s)\A([0-9]{1,10})_(.+)[.]csv\z"
_BLOCK_BYTES = 4 << 20


def _is_data_line() -> Column:
    return F.col("byte_offset") != 0


def _is_header() -> Column:
    return ~_is_data_line() & F.col("line_text").isin(
        CSV_HEADER, BYTE_ORDER_MARK + CSV_HEADER
    )


def _extract_file_name_part(group: int) -> Column:
    return F.nullif(F.regexp_extract("file_name", _FILE_NAME_PATTERN, group), F.lit(""))


def load_time() -> Column:
    """Return the load timestamp from the file name, or null if the name is nonstandard."""
    return from_epoch_seconds(_extract_file_name_part(1).cast("bigint"))


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Return each data line with its ``kind``, as a typed bar or as rejected text and a ``reason``."""
    return apply_steps(
        lines_df.filter(_is_data_line()),
        build_line_parsing_steps(LINE_POSITION_COLUMNS),
    )


def load_lines(lines_df: DataFrame, path: str) -> StoredTable:
    """Validate the lines once and store them partitioned by kind: intraday, monthly or rejected."""
    return StoredTable(lines_df.sparkSession, path, by_value="kind").replace(
        validate_lines(lines_df)
    )


def read_accepted_bars(table: StoredTable) -> DataFrame:
    """Read the valid bars from a typed table, with their source file and byte offset."""
    bars_df = table.read([INTRADAY, MONTHLY])
    return bars_df.select(
        *LINE_POSITION_COLUMNS,
        *BAR_COLUMNS,
        (F.col("kind") == MONTHLY).alias("is_monthly"),
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the invalid data lines with their original text and first rejection reason."""
    rejected_df = validate_lines(lines_df).filter(F.col("reason").isNotNull())
    return rejected_df.select(*LINE_POSITION_COLUMNS, "line_text", "reason")


def extract_text_fields(lines_df: DataFrame) -> DataFrame:
    """Extract the raw string fields of each parseable line in files with a valid header."""
    valid_files_df = lines_df.filter(_is_header()).select("file_name")
    data_lines_df = lines_df.filter(_is_data_line() & ~F.expr(is_blank("line_text")))
    hot_keys = HotKeys.find(lines_df, ["file_name"])
    matched_df = hot_keys.join(
        data_lines_df, valid_files_df, spread_by="byte_offset", how="left_semi"
    )
    records_df = matched_df.selectExpr(
        "*", pushdown_barrier("fields", split_record("line_text"))
    )
    text_cols = [
        F.nullif(F.get("fields", index), F.lit("")).alias(name)
        for index, name in enumerate(TEXT_COLUMNS)
    ]
    is_complete = (F.array_size("fields") == len(TEXT_COLUMNS)).alias("is_complete")
    return records_df.filter(F.col("fields").isNotNull()).select(
        *LINE_POSITION_COLUMNS, *text_cols, is_complete
    )


def _compute_file_digests(lines_df: DataFrame) -> DataFrame:
    """Compute each file's data line count and an order-sensitive 128-bit digest of its lines.

    Each line is hashed with its line number and the hashes are combined by XOR, so no task needs a
    whole file. Byte offsets cannot replace line numbers: they differ between LF and CRLF copies.
    """
    digest_cols = ("digest_a", "digest_b")
    hashed_df = lines_df.select(
        *LINE_POSITION_COLUMNS,
        _is_header().alias("is_header"),
        *[F.xxhash64(F.lit(name), "line_text").alias(name) for name in digest_cols],
    )
    numbered_df = with_preceding_total(
        hashed_df,
        "line_no",
        amount=F.lit(1),
        keys=["file_name"],
        block=F.floor(F.col("byte_offset") / _BLOCK_BYTES),
        order=F.col("byte_offset"),
    )
    return numbered_df.groupBy("file_name").agg(
        F.count_if(_is_data_line()).alias("data_lines"),
        F.bool_or("is_header").alias("has_header"),
        *[F.bit_xor(F.xxhash64("line_no", name)).alias(name) for name in digest_cols],
    )


def build_file_manifest(lines_df: DataFrame) -> DataFrame:
    """Return one row per file: file name metadata, line count, and the file it duplicates, if any."""
    content_keys = ["digest_a", "digest_b", "data_lines"]
    digests_df = materialize(_compute_file_digests(lines_df))
    originals_df = (
        digests_df.filter(F.col("data_lines") > 0)
        .groupBy(*content_keys)
        .agg(F.min("file_name").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    joined_df = HotKeys.find(digests_df, content_keys).join(
        digests_df, originals_df, "file_name", how="left"
    )
    return joined_df.select(
        "file_name",
        _extract_file_name_part(2).alias("symbol"),
        load_time().alias("load_time"),
        run_stamp(load_time()).alias("run_stamp"),
        "data_lines",
        "has_header",
        F.nullif(F.col("original"), F.col("file_name")).alias("copy_of"),
    )
