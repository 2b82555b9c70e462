"""Keyed tables derived solely from the raw layer, so they can be rebuilt at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.schema import KEY_COLUMNS, VALUE_COLUMNS
from barloom.sinks.raw import LINEAGE_COLUMNS, RawFolder
from barloom.sinks.table import StoredTable
from barloom.sources.bar_text import QUARANTINE, get_valid_bars
from barloom.workspace import materialize


def deduplicate_by_origin(bars: DataFrame) -> DataFrame:
    """Keep the latest bar by ``LINEAGE_COLUMNS`` for each symbol and time, and sum ``deliveries``."""
    latest_record = F.max(F.struct(*LINEAGE_COLUMNS, *VALUE_COLUMNS)).alias("last")
    aggregated = bars.groupBy(*KEY_COLUMNS).agg(
        latest_record, F.sum("deliveries").alias("deliveries")
    )
    return aggregated.select(*KEY_COLUMNS, "last.*", "deliveries")


def replay(raw_folder: RawFolder, root: str, by_day: bool = True) -> StoredTable:
    """Merge unprocessed raw loads into the keyed table under ``root``.

    The result is independent of ingestion order. Monthly loads span the full history,
    so their table does not benefit from ``by_day`` partitioning.
    """
    table = StoredTable(
        raw_folder.spark,
        f"{root}/bars",
        by_day="bar_time" if by_day else None,
        key=KEY_COLUMNS,
    )
    new_loads = raw_folder.loads(after=table.version().last_batch)
    if table.exists() and not new_loads:
        return table
    parsed_lines = materialize(raw_folder.read_deliveries(new_loads.values()))
    batch_id = max(new_loads, default=0)
    rejects = parsed_lines.filter(F.col("kind") == QUARANTINE).select(
        *LINEAGE_COLUMNS, "line_text", "reason"
    )
    StoredTable(raw_folder.spark, f"{root}/quarantine", key=LINEAGE_COLUMNS).append(
        rejects, batch_id
    )
    bars = deduplicate_by_origin(
        get_valid_bars(parsed_lines).withColumn("deliveries", F.lit(1))
    )
    return table.merge(
        bars,
        lambda target, source: deduplicate_by_origin(target.unionByName(source)),
        batch_id,
    )
