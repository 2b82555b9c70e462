"""Readers for raw CSV files on any Hadoop file system.

Files are always read line by line, so a malformed record cannot affect other lines. A line ends
in LF, CRLF or a lone CR. A leading byte order mark is skipped and excluded from byte offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.clock import from_epoch_seconds
from barloom.functions.csv_text import Steps, apply_steps
from barloom.operators.ordering import with_preceding_total
from barloom.sources.tables import build_stream_reader

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# Spark URL-encodes file names but leaves plus signs literal, so escape those before decoding.
_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"

SCAN_COLUMNS = (
    "value",
    "_metadata.file_path AS file_path",
    "_metadata.file_block_start AS split_start",
    _FILE_NAME,
)

_HAS_LONE_CR = r"instr(value, '\r') BETWEEN 1 AND length(value) - 1"

LINE_STEPS: Steps = (
    (
        "*",
        rf"if({_HAS_LONE_CR}, split(value, r'(?<=\r)(?!\z)'), array(value)) AS pieces",
    ),
    ("*", "posexplode(pieces) AS (piece_no, piece)"),
    (
        "file_path",
        "split_start",
        "file_name",
        # One task reads each split sequentially, so this ID preserves line order within the split.
        "monotonically_increasing_id() AS read_order",
        "octet_length(piece) + if(piece_no = size(pieces) - 1, 1, 0) AS line_bytes",
        r"replace(piece, '\r') AS line_text",
    ),
)


def scan_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all files under a directory as text, preserving the order within each split."""
    return spark.read.options(**TEXT_OPTIONS).text(input_dir).selectExpr(*SCAN_COLUMNS)


def stream_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream files as they arrive under a directory, with the same schema as ``scan_files``."""
    reader = build_stream_reader(spark, "value string").options(**TEXT_OPTIONS)
    return reader.text(input_dir).selectExpr(*SCAN_COLUMNS)


def split_lines_with_offsets(raw_df: DataFrame) -> DataFrame:
    """Return ``(file_name, byte_offset, line_text)`` for every line, including malformed ones."""
    lines = with_preceding_total(
        apply_steps(raw_df, LINE_STEPS),
        "byte_offset",
        amount=F.col("line_bytes"),
        keys=["file_path"],
        block=F.col("split_start"),
        order=F.col("read_order"),
    )
    return lines.select("file_name", "byte_offset", "line_text")


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all files under a directory and apply ``split_lines_with_offsets``."""
    return split_lines_with_offsets(scan_files(spark, input_dir))


def list_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each file's ``(path, file_name, modified_at)`` without opening it. Times are in UTC."""
    files_df = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True)
    modified_at = from_epoch_seconds(F.unix_seconds("modificationTime"))
    return files_df.select("path", F.expr(_FILE_NAME), modified_at.alias("modified_at"))


def read_weighted_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every ``line_text`` with ``weight`` 1, plus each file's first line with weight -1.

    The first lines cancel out in a weighted sum, which excludes headers without shuffling the rest.
    """
    lines = apply_steps(scan_files(spark, input_dir), LINE_STEPS)
    headers = lines.groupBy("file_path").agg(
        F.min_by("line_text", F.struct("split_start", "read_order")).alias("line_text")
    )
    return lines.select("line_text", F.lit(1).alias("weight")).unionByName(
        headers.select("line_text", F.lit(-1).alias("weight"))
    )
