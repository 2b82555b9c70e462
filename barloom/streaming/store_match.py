"""Reconcile rows arriving in the second store against the first store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import epoch_seconds, minutes
from barloom.operators.dedup import has_key
from barloom.operators.joins import HotKeys
from barloom.schema import KEY_COLUMNS, VALUE_COLUMNS
from barloom.sinks.table import StoredTable
from barloom.streaming.job import StreamJob
from barloom.workspace import materialize

STORES = ("first", "second")


def union_stores(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Union two streams, tagging each row with its source ``store``."""
    return first_df.withColumn("store", F.lit("first")).unionByName(
        second_df.withColumn("store", F.lit("second"))
    )


def match_rows(
    first_df: DataFrame, second_df: DataFrame, max_minutes: int = 60
) -> DataFrame:
    """Left join the second store to the first on bar key and load times within ``max_minutes``.

    Exact duplicates are dropped. The join key includes a load-time bucket, so a frequently
    redelivered bar is only compared with deliveries loaded at about the same time.
    """
    tolerance = minutes(max_minutes)

    def time_bucket(shift: int) -> Column:
        return F.floor(
            epoch_seconds(F.col("loaded_at") + tolerance * shift) / (120 * max_minutes)
        )

    payload = F.struct("arrival_id", "loaded_at", F.struct(*VALUE_COLUMNS).alias("bar"))
    candidate_buckets = F.explode(F.sequence(time_bucket(-1), time_bucket(1))).alias(
        "period"
    )
    load_bucket = time_bucket(0).alias("period")
    hot_keys = HotKeys.find(
        first_df.select(*KEY_COLUMNS, load_bucket), [*KEY_COLUMNS, "period"]
    )
    first_df = first_df.distinct()
    second_df = second_df.distinct()
    first_bucketed = first_df.select(*KEY_COLUMNS, payload.alias("first"), load_bucket)
    second_bucketed = second_df.select(
        *KEY_COLUMNS, payload.alias("second"), candidate_buckets
    )
    pairs = materialize(
        hot_keys.join(first_bucketed, second_bucketed, spread_by="first.arrival_id")
        .filter(
            F.abs(F.col("second.loaded_at") - F.col("first.loaded_at")) <= tolerance
        )
        .select(
            F.col("second.arrival_id").alias("second_arrival_id"),
            F.col("first.arrival_id").alias("first_arrival_id"),
            *KEY_COLUMNS,
            (F.col("second.bar") == F.col("first.bar")).alias("same_values"),
        )
    )
    matched_ids = pairs.select("second_arrival_id").distinct()
    second_keys = second_df.select(
        F.col("arrival_id").alias("second_arrival_id"), *KEY_COLUMNS
    )
    unmatched_df = second_keys.join(matched_ids, "second_arrival_id", "left_anti")
    return pairs.unionByName(unmatched_df, allowMissingColumns=True)


def _get_rows_to_match(
    first_log: StoredTable, second_log: StoredTable
) -> list[DataFrame]:
    """Read from each store's log all rows for the keys that the last batch wrote to either store.

    Day partitions written only by this batch are read in full. The rest are filtered by the batch's
    keys. Both logs use the same filter, so any false positive is read along with its matching rows.
    """
    versions = first_log.version(), second_log.version()
    affected_days = {day for version in versions for day in version.written} & set(
        second_log.parts()
    )
    existing_days = {
        day
        for day in affected_days
        for v in versions
        if v.folders.get(day) != v.written.get(day)
    }
    batch_df = first_log.read_last_write(existing_days).union(
        second_log.read_last_write(existing_days)
    )

    def read_affected_rows(log: StoredTable) -> DataFrame:
        candidates = log.read_around(batch_df, KEY_COLUMNS, existing_days)
        # Matching reads its input twice, so materialize to avoid rescanning whole partitions.
        return log.read(affected_days - existing_days).union(
            materialize(candidates) if existing_days else candidates
        )

    return [read_affected_rows(first_log), read_affected_rows(second_log)]


@dataclass(frozen=True)
class StoreMatch(StreamJob):
    """Reconcile the ``union_stores`` stream. A late match retracts the earlier unmatched row."""

    max_minutes: int = 60

    @property
    def matches(self) -> StoredTable:
        """Current match results. Each batch recomputes matches only for the affected bars."""
        return self.table("matches", by_day="bar_time", key=KEY_COLUMNS)

    def process(self, batch_df: DataFrame, batch: int) -> None:
        first_log, second_log = (self._log(batch_df, store, batch) for store in STORES)
        self.matches.append(
            match_rows(*_get_rows_to_match(first_log, second_log), self.max_minutes),
            batch,
        )

    def result(self) -> DataFrame:
        return self.matches.read()

    def _log(self, batch_df: DataFrame, store: str, batch: int) -> StoredTable:
        store_df = batch_df.filter(has_key() & (F.col("store") == store)).drop("store")
        return self.table(store, by_day="bar_time").append(store_df, batch)
