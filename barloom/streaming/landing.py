"""Streaming ingestion into the raw layer and from there into the typed bronze table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.plans import bronze, ingest
from barloom.sinks.table import StoredTable
from barloom.sources.replies import route_replies
from barloom.streaming.job import StreamJob

_METRIC_COLUMNS = ("accepted_lines", "rejected_lines", "accepted_volume")


@dataclass(frozen=True)
class ReplyIngest(StreamJob):
    """Ingest replies of both load modes as they arrive, and record a receipt for each."""

    watchlists: DataFrame

    @property
    def landing(self) -> ingest.LandingZone:
        """The landing zone: raw folders, journal and quarantine."""
        return ingest.LandingZone(self.spark, self.root)

    def process(self, df: DataFrame, batch: int) -> None:
        journal = self.landing.land(route_replies(df, self.watchlists), batch).journal
        self.table("receipts").append(ingest.receipts(journal.read_last_write()), batch)

    def result(self) -> DataFrame:
        return self.table("receipts").read()


def _sum_metrics_by_file(metrics_df: DataFrame) -> DataFrame:
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _METRIC_COLUMNS]
    return metrics_df.groupBy("file_name").agg(*totals)


class BronzeLoad(StreamJob):
    """Parse and validate raw lines as they arrive, and record load metrics for every file."""

    @property
    def typed(self) -> StoredTable:
        """Intraday bars, monthly bars and rejected lines, partitioned by ``kind``."""
        return self.table("typed", by_value="kind")

    def process(self, df: DataFrame, batch: int) -> None:
        validated_df = self.typed.append(
            bronze.validate_lines(df), batch
        ).read_last_write()
        line_metrics = validated_df.select(
            "file_name",
            F.col("reason").isNull().cast("bigint").alias("accepted_lines"),
            F.col("reason").isNotNull().cast("bigint").alias("rejected_lines"),
            F.col("volume").alias("accepted_volume"),
        )
        headers = df.filter(F.col("byte_offset") == 0).select("file_name")
        file_metrics = _sum_metrics_by_file(
            line_metrics.unionByName(headers, allowMissingColumns=True)
        )
        self.table("tallies").append(file_metrics, batch)

    def result(self) -> DataFrame:
        """Return one row of metrics per file, summed because a file may span several batches."""
        return _sum_metrics_by_file(self.table("tallies").read())
