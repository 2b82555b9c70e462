"""Where the layers live, and how the ``object_storage`` setting chooses between stores."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barloom import files
from barloom.functions.clock import RUN_STAMP_FORMAT
from barloom.sinks.search import Connector, SearchIndex
from barloom.sinks.table import StoredTable
from barloom.sources.settings import HDFS, S3, SEARCH
from barloom.workspace import materialize


@dataclass(frozen=True)
class Lake:
    """Root paths or URIs of the two file stores and the search indexes."""

    spark: SparkSession
    first_store: str
    second_store: str
    search_store: str
    connector: Connector | None = None

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        first_store: str | None = None,
        second_store: str | None = None,
        search_store: str | None = None,
        connector: Connector | None = None,
    ) -> Lake:
        """Create a lake whose store paths default to subdirectories of ``root``."""
        return cls(
            spark,
            first_store or f"{root}/first_store",
            second_store or f"{root}/second_store",
            search_store or f"{root}/search",
            connector,
        )

    def raw_store(self, storage: str) -> str:
        """Return the store for raw loads: the first for ``hdfs``, otherwise the second."""
        return self.first_store if storage == HDFS else self.second_store

    def gold_folder(self, storage: str) -> str:
        """Return the output directory for marts."""
        roots = {
            HDFS: self.first_store,
            S3: self.second_store,
            SEARCH: self.search_store,
        }
        return f"{roots[storage]}/gold"

    def snapshot_path(self, storage: str, run_time: datetime) -> str:
        """Return the path of a run's mart snapshot, in the gold layer or a per-run search index."""
        if storage == SEARCH:
            return self._run_index(run_time).path
        return f"{self.gold_folder(storage)}/{run_time:{RUN_STAMP_FORMAT}}.parquet"

    def has_snapshot(self, storage: str, run_time: datetime) -> bool:
        """Return whether a run's mart snapshot has been fully written."""
        if storage == SEARCH:
            return self._run_index(run_time).table.exists()
        return files.is_complete(self.spark, self.snapshot_path(storage, run_time))

    def write_snapshot(
        self, mart: DataFrame, storage: str, run_time: datetime
    ) -> DataFrame:
        """Compute and write a run's mart snapshot, and return the stored rows.

        An existing snapshot raises ``FileExistsError`` on ``hdfs`` and is overwritten elsewhere.
        """
        if storage == SEARCH:
            mart = materialize(mart)
            self._run_index(run_time).export(mart, keep_others=False)
            return mart
        target_path = self.snapshot_path(storage, run_time)
        writer = mart.write.options(**files.MARK_SUCCESS)
        if storage == S3:
            writer.mode("overwrite").parquet(target_path)
        elif files.exists(self.spark, target_path):
            raise FileExistsError(target_path)
        else:
            # Stage the write so a failed run cannot leave partial output that blocks a retry.
            writer.parquet(staging_path := files.make_staging_path(target_path))
            files.commit_staged_path(self.spark, staging_path, target_path)
        return self.spark.read.schema(mart.schema).parquet(target_path)

    def quarantine(self, storage: str, name: str) -> StoredTable:
        """Return the quarantine table for a job's rejected rows."""
        return StoredTable(self.spark, f"{self.raw_store(storage)}/quarantine/{name}")

    def index(self, name: str) -> SearchIndex:
        """Return the search index with the given name."""
        return SearchIndex(self.spark, f"{self.search_store}/{name}", self.connector)

    def _run_index(self, run_time: datetime) -> SearchIndex:
        return self.index(run_time.strftime(RUN_STAMP_FORMAT))
