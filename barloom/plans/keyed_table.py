"""A table keyed by symbol and time, with one bar per key; faster than the deduplicating view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators.dedup import has_key, get_rows_missing_key, latest_bars
from barloom.schema import KEY_COLUMNS, VALUE_COLUMNS
from barloom.sinks.table import StoredTable

_NON_KEY_COLUMNS = (*VALUE_COLUMNS, "arrival_id", "loaded_at")


def get_keyed_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the keyed table, partitioned by day and sorted by time and symbol."""
    return StoredTable(
        spark, f"{root}/bars", by_day="bar_time", order=["bar_time", "symbol"]
    )


def quarantine(spark: SparkSession, root: str) -> StoredTable:
    """Return the table of rows rejected for a missing symbol or timestamp."""
    return StoredTable(spark, f"{root}/quarantine")


def build(df: DataFrame, root: str) -> StoredTable:
    """Overwrite the table with the latest version of each bar in ``df``."""
    quarantine(df.sparkSession, root).replace(get_rows_missing_key(df).distinct())
    return get_keyed_table(df.sparkSession, root).replace(latest_bars(df))


def merge_bars(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge two sets of keyed bars and label each key with its merge ``outcome``.

    Arrival IDs are not comparable across stores, so ``loaded_at`` determines which rows are stale.
    """
    joined_df = stored_df.select(
        *KEY_COLUMNS, F.struct(*_NON_KEY_COLUMNS).alias("old")
    ).join(
        incoming_df.select(*KEY_COLUMNS, F.struct(*_NON_KEY_COLUMNS).alias("new")),
        list(KEY_COLUMNS),
        "full",
    )
    old_values, new_values = (
        F.struct(*[f"{side}.{name}" for name in VALUE_COLUMNS])
        for side in ("old", "new")
    )
    outcome = (
        F.when(F.col("new").isNull(), "untouched")
        .when(F.col("old").isNull(), "inserted")
        .when(F.col("new.loaded_at") < F.col("old.loaded_at"), "stale")
        .when(old_values.eqNullSafe(new_values), "unchanged")
        .otherwise("updated")
    )
    keep_old = F.col("outcome").isin("untouched", "stale")
    selected_record = F.when(keep_old, F.col("old")).otherwise(F.col("new"))
    merged_df = joined_df.withColumn("outcome", outcome).withColumn(
        "winner", selected_record
    )
    return merged_df.select(*KEY_COLUMNS, "winner.*", "outcome")


def upsert_batch(batch_df: DataFrame, root: str) -> DataFrame:
    """Upsert landed rows into the existing table, rewriting only the affected day partitions.

    Returns the whole table with the ``outcome`` of this merge for every bar.
    """
    spark = batch_df.sparkSession
    table = get_keyed_table(spark, root)
    rejected_df = get_rows_missing_key(batch_df).distinct()
    quarantine(spark, root).merge(
        rejected_df, lambda old, new: old.unionByName(new).distinct()
    )

    incoming_df = latest_bars(batch_df)
    affected_partitions = table.parts_of(batch_df.filter(has_key()))
    unaffected_df = table.read(
        set(table.parts()) - set(affected_partitions)
    ).withColumn("outcome", F.lit("untouched"))
    table.replace(
        merge_bars(table.read(affected_partitions), incoming_df), affected_partitions
    )
    return table.read(affected_partitions).unionByName(unaffected_df)
