"""The nightly job: ingest provider replies, then rebuild and publish the symbol mart.

A run first records its time and settings, and each stage persists output that marks it complete.
A restarted run skips completed stages, so nothing is ingested or published twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom import files
from barloom.functions.clock import RUN_STAMP_FORMAT
from barloom.operators.dedup import (
    get_rows_missing_key,
    union_with_new_flag,
    unique_marked_bars,
)
from barloom.operators.summary import MART_COLUMNS, mart_columns, summarize
from barloom.plans.ingest import ROUTES, ingest
from barloom.plans.publish import SYMBOL_MART
from barloom.sinks.lake import Lake
from barloom.sinks.table import StoredTable
from barloom.sources.bar_text import INTRADAY
from barloom.sources.replies import INTRADAY_ROUTE
from barloom.sources.settings import Settings


@dataclass(frozen=True)
class NightlyRun:
    """A single nightly run and the settings it started with."""

    lake: Lake
    run_time: datetime
    settings: Settings

    @classmethod
    def begin(
        cls, lake: Lake, settings: Settings, run_time: datetime | None = None
    ) -> NightlyRun:
        """Start or resume the run for ``run_time``.

        Without ``run_time``, resume the latest run if it is unfinished; otherwise start a new one.
        A resumed run uses its recorded settings, so it never switches stores partway through.
        """
        stores = (lake.first_store, lake.second_store)
        run_paths = {
            run_id: f"{store}/runs/{run_id}"
            for store in stores
            for run_id in files.list_names(lake.spark, f"{store}/runs")
        }
        run_id = (
            run_time.strftime(RUN_STAMP_FORMAT)
            if run_time
            else max(run_paths, default=None)
        )
        if run_id in run_paths and files.exists(
            lake.spark, f"{run_paths[run_id]}/settings.json"
        ):
            saved_settings = json.loads(
                files.read_text(lake.spark, f"{run_paths[run_id]}/settings.json")
            )
            nightly_run = cls(
                lake,
                datetime.strptime(run_id, RUN_STAMP_FORMAT),
                Settings(**saved_settings),
            )
            if run_time or not nightly_run.is_finished:
                return nightly_run
        nightly_run = cls(lake, run_time or datetime.now(), settings.validated())
        files.create_text(
            lake.spark,
            f"{nightly_run.folder}/settings.json",
            json.dumps(asdict(settings)),
        )
        return nightly_run

    @property
    def storage(self) -> str:
        """The storage backend used for ingestion and publishing."""
        return self.settings.object_storage

    @property
    def folder(self) -> str:
        """The directory where the run records its progress."""
        return f"{self.lake.raw_store(self.storage)}/runs/{self.run_time:{RUN_STAMP_FORMAT}}"

    @property
    def is_finished(self) -> bool:
        """Whether the run's success marker exists."""
        return files.exists(self.lake.spark, f"{self.folder}/success.json")

    def run(
        self,
        replies_df: DataFrame,
        watchlists: DataFrame,
        history: Callable[[str], DataFrame],
    ) -> DataFrame:
        """Run the remaining stages and return the mart with each symbol's ``new_bars`` count.

        ``history`` returns the rows a storage backend held before its first load. Each load's CSV
        files are parsed once, by the first run that discovers them.
        """
        lake, storage = self.lake, self.storage
        mart_table = StoredTable(lake.spark, f"{self.folder}/mart")
        if not mart_table.exists():
            landing_zone = ingest(replies_df, watchlists, self.settings, lake, ROUTES)
            stored_df = history(storage)
            landed_df = landing_zone.typed(INTRADAY_ROUTE).read([INTRADAY])
            lake.quarantine(storage, SYMBOL_MART).replace(
                get_rows_missing_key(stored_df)
            )
            mart_table.replace(
                build_mart_with_new_bars(
                    stored_df, landed_df, self.settings.interval_minutes
                )
            )

        if not self.is_finished:
            mart_df = mart_table.read().select(*MART_COLUMNS)
            if not lake.has_snapshot(storage, self.run_time):
                lake.write_snapshot(mart_df, storage, self.run_time)
            lake.index(SYMBOL_MART).export(mart_df)
            success_marker = {
                "published_to": lake.snapshot_path(storage, self.run_time)
            }
            files.create_text(
                lake.spark, f"{self.folder}/success.json", json.dumps(success_marker)
            )
        return mart_table.read()


def build_mart_with_new_bars(
    stored_df: DataFrame, landed_df: DataFrame, interval_minutes: int
) -> DataFrame:
    """Build the symbol mart from both inputs; ``new_bars`` counts landed bars not already stored."""
    new_bar_count = F.count_if("is_new").alias("new_bars")
    summary_df = summarize(
        unique_marked_bars(union_with_new_flag(stored_df, landed_df)),
        ["symbol"],
        new_bar_count,
    )
    return summary_df.select(*mart_columns(interval_minutes), "new_bars")
