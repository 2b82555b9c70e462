"""Compact the many small loads in both raw stores into a single archive of deduplicated bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.daily import trade_date
from barloom.operators.dedup import has_key, get_rows_missing_key, deduplicate_bars
from barloom.sinks.table import StoredTable


def consolidate(
    first_store: DataFrame, second_store: DataFrame, root: str
) -> DataFrame:
    """Write the archive partitioned by day and reconcile daily rows read against bars written."""
    spark = first_store.sparkSession
    rows = first_store.withColumn("store", F.lit("first")).unionByName(
        second_store.withColumn("store", F.lit("second"))
    )
    StoredTable(spark, f"{root}/quarantine").replace(get_rows_missing_key(rows))
    archive = StoredTable(spark, f"{root}/bars", by_day="bar_time").replace(
        deduplicate_bars(rows)
    )

    source_counts = (
        rows.filter(has_key())
        .groupBy(trade_date())
        .agg(
            F.count_if(F.col("store") == "first").alias("first_store_rows"),
            F.count_if(F.col("store") == "second").alias("second_store_rows"),
        )
    )
    archive_stats = (
        archive.read()
        .groupBy(trade_date())
        .agg(
            F.count("*").alias("archived_bars"),
            F.count_distinct("symbol").alias("symbol_count"),
            F.sum("volume").alias("total_volume"),
        )
    )
    return source_counts.join(archive_stats, "trade_date")
