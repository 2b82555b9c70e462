"""Assign landed bars the ``loaded_at`` and ``arrival_id`` that distinguish their revisions.

IDs are assigned once and persisted. Each batch continues from the current maximum ID. Within a
batch, IDs are ordered by load time, then by source reply or file, then by line position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom import files
from barloom.operators.joins import HotKeys
from barloom.operators.ordering import with_sort_position
from barloom.plans import bronze
from barloom.schema import BAR_COLUMNS, TABLE_SCHEMAS
from barloom.sinks.raw import LOAD_NAME_PATTERN, RawFolder
from barloom.sinks.table import StoredTable
from barloom.sources.bar_text import MONTHLY
from barloom.sources.raw_csv import list_files, read_lines
from barloom.sources.tables import read_table, table_path
from barloom.workspace import materialize

_SOURCE_TYPE = "struct<reply_id: bigint, file_name: string, position: bigint>"


def _select_candidate_bars(
    validated_df: DataFrame, loaded_at: Column, *source_cols: Column | str
) -> DataFrame:
    return validated_df.filter(F.col("reason").isNull()).select(
        *BAR_COLUMNS,
        loaded_at.alias("loaded_at"),
        (F.col("kind") == MONTHLY).alias("is_monthly"),
        F.struct(*source_cols).cast(_SOURCE_TYPE).alias("source"),
    )


def arrivals_from_files(
    validated_df: DataFrame, otherwise_loaded_at: str = "bar_time"
) -> DataFrame:
    """Return the valid bars, taking ``loaded_at`` from the file name if it has a timestamp."""
    loaded_at = F.coalesce(bronze.load_time(), otherwise_loaded_at)
    return _select_candidate_bars(
        validated_df, loaded_at, F.lit(None), *bronze.LINE_POSITION_COLUMNS
    )


def arrivals_from_loads(raw_folder: RawFolder) -> DataFrame:
    """Return the bars in a raw folder's loads, using each reply's fetch time as ``loaded_at``."""
    deliveries_df = raw_folder.read_deliveries(raw_folder.loads().values())
    return _select_candidate_bars(
        deliveries_df, F.col("fetched_at"), "reply_id", F.lit(None), "line_no"
    )


def _get_max_arrival_id(df: DataFrame) -> int:
    return df.agg(F.max("arrival_id")).first()[0] or 0


def admit(bars_df: DataFrame, path: str) -> DataFrame:
    """Assign IDs to bars from new sources and append them; return all bars stored at ``path``."""
    table = StoredTable(bars_df.sparkSession, path)
    max_id = 0
    if table.exists():
        bars_df = bars_df.join(table.read(), "source", "left_anti")
        max_id = _get_max_arrival_id(table.read())
    numbered_df = with_sort_position(bars_df, ["loaded_at", "source"])
    arrival_id = (F.col("sort_position") + max_id).alias("arrival_id")
    table.append(
        numbered_df.select(
            arrival_id, *BAR_COLUMNS, "loaded_at", "is_monthly", "source"
        )
    )
    return table.read().drop("source")


def _read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if files.exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return spark.createDataFrame([], TABLE_SCHEMAS[name])


def import_folder(spark: SparkSession, raw_folder: str, data_dir: str) -> DataFrame:
    """Append new lines to the input tables and return the new data lines with validation results.

    Each step appends only missing rows, so a failed import is safe to rerun.
    """
    existing_df = _read_table_or_empty(spark, data_dir, "bronze_lines")
    lines_df = materialize(
        read_lines(spark, raw_folder).join(
            existing_df, list(bronze.LINE_POSITION_COLUMNS), "left_anti"
        )
    )
    validated_df = materialize(bronze.validate_lines(lines_df))

    load_root = F.regexp_extract(
        "path", rf"(?s)\A(.*)/{LOAD_NAME_PATTERN}/[^/]*\z", 1
    ).alias("home")
    files_df = list_files(spark, raw_folder).select("*", load_root)
    load_roots = (
        files_df.filter(F.col("home") != "").select("home").distinct().collect()
    )
    external_files = files_df.filter(F.col("home") == "").groupBy("file_name")
    mtimes_df = external_files.agg(F.max("modified_at").alias("modified_at"))
    timestamped_df = HotKeys.find(validated_df, ["file_name"]).join(
        validated_df, mtimes_df, spread_by="byte_offset"
    )
    bars_df = arrivals_from_files(timestamped_df, otherwise_loaded_at="modified_at")
    for (folder,) in load_roots:
        bars_df = bars_df.unionByName(arrivals_from_loads(RawFolder(spark, folder)))

    arrivals_df = admit(bars_df, f"{data_dir}/arrivals")
    for name, is_monthly in (("time_series", False), ("monthly_series", True)):
        is_new = F.col("arrival_id") > _get_max_arrival_id(
            _read_table_or_empty(spark, data_dir, name)
        )
        new_bars_df = arrivals_df.filter(
            is_new & (F.col("is_monthly") == is_monthly)
        ).drop("is_monthly")
        new_bars_df.write.mode("append").parquet(table_path(data_dir, name))
    lines_df.write.mode("append").parquet(table_path(data_dir, "bronze_lines"))
    return validated_df
