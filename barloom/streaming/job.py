"""Base class for streaming jobs: checkpointing, tables under one root and exactly-once batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barloom.sinks.table import StoredTable


@dataclass(frozen=True)
class StreamJob(ABC):
    """A job whose checkpoint and tables are stored under ``root`` and must be kept together.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID. Every table
    records its last committed batch, so writes that already completed are skipped.
    """

    spark: SparkSession
    root: str

    @abstractmethod
    def process(self, df: DataFrame, batch: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def table(self, name: str, **options: str | Sequence[str]) -> StoredTable:
        """Return the named table under the job's root."""
        return StoredTable(self.spark, f"{self.root}/{name}", **options)

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start with a trigger interval such as ``"1 minute"``, or ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = source.writeStream.foreachBatch(self.process).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.root}/checkpoint").start()

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process the data that has arrived since the last run, stop, and return the result."""
        self.start(source).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            # No input files yet. Create the tables with an empty batch that precedes batch 0.
            self.process(self.spark.createDataFrame([], source.schema), batch=-1)
            return self.result()
