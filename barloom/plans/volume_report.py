"""Report of traded volume per symbol, computed directly from raw CSV lines.

The input is not deduplicated, so the totals reflect everything ingested and exceed the mart's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom import files
from barloom.functions.csv_text import pushdown_barrier, matches, split_record
from barloom.operators.ordering import with_sort_position
from barloom.schema import CSV_COLUMNS
from barloom.sources.raw_csv import read_weighted_lines

UNKNOWN_SYMBOL = "unknown"

_VOLUME = f"get(fields, {list(CSV_COLUMNS).index('volume')})"
_SYMBOL = f"get(fields, {list(CSV_COLUMNS).index('symbol')})"


def sum_volume_by_symbol(lines: DataFrame) -> DataFrame:
    """Sum volume by symbol over ``(line_text, weight)`` rows. Malformed lines add 0 to ``unknown``.

    A line may hold any 64-bit value, so the sum uses decimals to avoid overflow. A total outside
    the 64-bit range becomes null instead of wrapping around.
    """
    has_required_fields = f"array_size(fields) = {len(CSV_COLUMNS)} AND {_SYMBOL} != ''"
    is_parseable = F.expr(
        f"{has_required_fields} AND {matches(_VOLUME, '[+-]?[0-9]+')}"
    )
    records = lines.selectExpr(
        "weight", pushdown_barrier("fields", split_record("line_text"))
    )
    records = records.withColumn(
        "volume", F.when(is_parseable, F.expr(_VOLUME).try_cast("bigint"))
    )

    symbol = F.when(F.col("volume").isNull(), UNKNOWN_SYMBOL).otherwise(F.expr(_SYMBOL))
    weighted_volume = F.coalesce("volume", F.lit(0)).cast("decimal(19,0)") * F.col(
        "weight"
    )
    totals = records.groupBy(symbol.alias("symbol")).agg(
        F.sum(weighted_volume).try_cast("bigint").alias("total_volume"),
        F.sum("weight").alias("lines"),
    )
    return totals.filter(F.col("lines") > 0).drop("lines")


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines (``byte_offset`` 0) and add a weight of 1 for ``sum_volume_by_symbol``."""
    return lines.filter(F.col("byte_offset") != 0).select(
        "line_text", F.lit(1).alias("weight")
    )


def write_report(lines: DataFrame, output: str) -> DataFrame:
    """Write ``symbol<TAB>total`` lines to a new directory, sorted by symbol across all files."""
    if files.exists(lines.sparkSession, output):
        raise FileExistsError(output)
    totals = with_sort_position(sum_volume_by_symbol(lines), ["symbol"])
    report_line = F.concat_ws("\t", "symbol", "total_volume")
    totals.orderBy("sort_position").select(report_line).write.text(output)
    return totals


def write_folder_report(spark: SparkSession, raw_folder: str, output: str) -> DataFrame:
    """Write the report for all CSV files under ``raw_folder`` and return its rows."""
    return write_report(read_weighted_lines(spark, raw_folder), output)
