"""Ingest provider replies into the raw layer: nightly deltas, initial snapshots and backfills."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.clock import day_of, epoch_seconds
from barloom.operators.pruning import prune_by_day_ranges
from barloom.schema import BAR_COLUMNS, KEY_COLUMNS, VALUE_COLUMNS
from barloom.sinks.lake import Lake
from barloom.sinks.raw import LINEAGE_COLUMNS, RawFolder
from barloom.sinks.table import StoredTable
from barloom.sources.bar_text import INTRADAY, validate_fields, get_valid_bars
from barloom.sources.replies import (
    INTRADAY_ROUTE,
    MONTHLY_ROUTE,
    split_line_fields,
    parse_reply_lines,
    route_replies,
)
from barloom.sources.settings import MONTHLY, Settings
from barloom.workspace import materialize

ROUTES = (INTRADAY_ROUTE, MONTHLY_ROUTE)

# Line dispositions (values of the ``fate`` column), in addition to the route names.
HEADER = "header"
QUARANTINE = "quarantine"
BACKFILL = "backfill"

_ROUTE_BY_DISPOSITION = {**{route: route for route in ROUTES}, BACKFILL: INTRADAY_ROUTE}


def classify_lines(routed_df: DataFrame) -> DataFrame:
    """Parse replies into lines and record each line's disposition in the ``fate`` column.

    Monthly replies are ingested in full. Intraday replies overlap with earlier ones, so only the
    day before the request is ingested, and valid lines from other days are dropped.
    """
    is_previous_day = F.datediff(day_of("fetched_at"), day_of("bar_time")) == 1
    disposition = (
        F.when(F.col("line_no") == 1, HEADER)
        .when(F.col("bar_time").isNull(), QUARANTINE)
        .when((F.col("route") == MONTHLY_ROUTE) | is_previous_day, F.col("route"))
    )
    return (
        parse_reply_lines(routed_df)
        .withColumn("fate", disposition)
        .filter(F.col("fate").isNotNull())
    )


def receipts(lines_df: DataFrame) -> DataFrame:
    """Count the landed, skipped (other-day) and quarantined lines of each reply."""
    landed_count = F.count_if(F.col("fate").isin(*ROUTES))
    invalid_count = F.count_if(F.col("fate") == QUARANTINE)
    return lines_df.groupBy("reply_id", "symbol", "route").agg(
        landed_count.alias("landed_lines"),
        (F.max("data_lines") - landed_count - invalid_count).alias("other_day_lines"),
        invalid_count.alias("bad_lines"),
    )


@dataclass(frozen=True)
class LandingZone:
    """The raw layer of one store and its ingestion journal.

    Replies are parsed once and written to the journal, which stores each line with its reply,
    partitioned by disposition. That single write serves as the quarantine, the record of processed
    replies, and the source of the CSV load with the same number. Recovery therefore only needs to
    complete the last load.
    """

    spark: SparkSession
    store: str

    @property
    def journal(self) -> StoredTable:
        """The retained lines, partitioned by ``fate``. Every processed reply has a header line."""
        return StoredTable(self.spark, f"{self.store}/journal", by_value="fate")

    def raw_folder(self, route: str) -> RawFolder:
        """Return a route's folder of CSV loads. Bars of different intervals never share a folder."""
        return RawFolder(self.spark, f"{self.store}/bronze/{route}")

    def land(self, routed_df: DataFrame, batch_id: int | None = None) -> LandingZone:
        """Ingest the routed replies, skipping those already processed."""
        if self.journal.exists():
            self.finish_last_load()
            processed_df = prune_by_day_ranges(
                self.journal.read([HEADER]), routed_df, "fetched_at"
            )
            routed_df = routed_df.join(processed_df, "reply_id", "left_anti")
        self.journal.append(classify_lines(routed_df), batch_id)
        self.finish_last_load()
        return self

    def landed_lines(self, route: str) -> DataFrame:
        """Return all lines landed on a route, with their source reply and load time."""
        return self.journal.read([route]).select(
            "reply_id",
            "line_no",
            epoch_seconds("fetched_at").alias("load_id"),
            "symbol",
            "bar_time",
            F.concat("line", F.lit(","), "symbol").alias("landed_line"),
        )

    def quarantined_lines(self) -> DataFrame:
        """Return the data lines that failed validation."""
        lines_df = self.journal.read([QUARANTINE])
        return lines_df.select(
            "reply_id", "line_no", "symbol", "fetched_at", "route", "line"
        )

    def typed(self, route: str) -> StoredTable:
        """Parse a route's CSV loads into a typed table, with bars and rejects partitioned separately.

        The update is incremental: only loads not yet in the table are read.
        """
        table = StoredTable(self.spark, f"{self.store}/typed/{route}", by_value="kind")
        raw_folder = self.raw_folder(route)
        new_loads = raw_folder.loads(after=table.version().last_batch)
        if new_loads or not table.exists():
            table.append(
                raw_folder.read_checked(new_loads.values()),
                batch=max(new_loads, default=0),
            )
        return table

    def finish_last_load(self) -> None:
        """Write the CSV load for the latest journal entry, unless it already exists."""
        version = self.journal.version()
        for disposition, route in _ROUTE_BY_DISPOSITION.items():
            if disposition in version.written:
                lines_df = self.journal.read_last_write([disposition])
                fields_df = lines_df.select(
                    *split_line_fields(F.col("line")), "symbol", *LINEAGE_COLUMNS
                )
                self.raw_folder(route).add_load(fields_df, version.write_number)


def ingest(
    replies_df: DataFrame,
    watchlists: DataFrame,
    settings: Settings,
    lake: Lake,
    routes: Sequence[str] | None = None,
) -> LandingZone:
    """Ingest watchlisted replies for ``routes``, defaulting to the configured load mode's route."""
    routes = routes or [
        MONTHLY_ROUTE if settings.load_mode == MONTHLY else INTRADAY_ROUTE
    ]
    landing_zone = LandingZone(lake.spark, lake.raw_store(settings.object_storage))
    return landing_zone.land(route_replies(replies_df, watchlists, routes))


def get_latest_reply_bars(replies_df: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return each watchlisted intraday bar's last occurrence in its latest reply, with the raw line."""
    lines_df = parse_reply_lines(
        route_replies(replies_df, watchlists, [INTRADAY_ROUTE])
    )
    source_cols = (*LINEAGE_COLUMNS, "data_lines", "line")
    fields_df = lines_df.filter(F.col("bar_time").isNotNull()).select(
        *source_cols, "symbol", *split_line_fields(F.col("line"))
    )
    latest_bar = F.max(F.struct(*source_cols, *VALUE_COLUMNS)).alias("bar")
    return (
        get_valid_bars(validate_fields(fields_df, source_cols))
        .groupBy(*KEY_COLUMNS)
        .agg(latest_bar)
        .select(*KEY_COLUMNS, "bar.*")
    )


def backfill(
    replies_df: DataFrame,
    watchlists: DataFrame,
    stored_df: DataFrame,
    landing_zone: LandingZone,
) -> DataFrame:
    """Ingest the bars missing from both ``stored_df`` and the raw folder as a separate load.

    Returns the backfilled bars, each with its source ``reply_id``.
    """
    candidates_df = materialize(get_latest_reply_bars(replies_df, watchlists))
    landing_zone.finish_last_load()
    landed_df = landing_zone.typed(INTRADAY_ROUTE).read([INTRADAY])
    existing_keys_df = stored_df.select(*KEY_COLUMNS).unionByName(
        landed_df.select(*KEY_COLUMNS)
    )
    pruned_keys_df = prune_by_day_ranges(existing_keys_df, candidates_df, "bar_time")
    missing_df = materialize(
        candidates_df.join(pruned_keys_df.distinct(), list(KEY_COLUMNS), "left_anti")
    )
    if not missing_df.isEmpty():
        journal_cols = {"route": F.lit(INTRADAY_ROUTE), "fate": F.lit(BACKFILL)}
        landing_zone.journal.append(
            missing_df.drop(*VALUE_COLUMNS).withColumns(journal_cols)
        )
        landing_zone.finish_last_load()
    return missing_df.select(*BAR_COLUMNS, "reply_id")
