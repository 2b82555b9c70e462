"""Batch job entry points that run on a directory of input tables.

Jobs that write output accept a ``root``, which defaults to a new directory in shared scratch space.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.clock import time_literal
from barloom.operators import summary
from barloom.operators.dedup import deduplicate_bars
from barloom.operators.joins import HotKeys
from barloom.plans import (
    archive,
    arrivals,
    bronze,
    extract,
    ingest,
    keyed_table,
    mart_refresh,
    mart_views,
    operations,
    publish,
    replay,
    volume_report,
    warehouse,
)
from barloom.plans.nightly import NightlyRun
from barloom.schema import BAR_COLUMNS
from barloom.sinks.lake import Lake
from barloom.sinks.raw import RawFolder
from barloom.sinks.settings_table import DatabaseSettings, FolderSettings
from barloom.sinks.table import StoredTable
from barloom.sources import settings
from barloom.sources.database import Database
from barloom.sources.replies import INTRADAY_ROUTE, MONTHLY_ROUTE, route_replies
from barloom.sources.tables import read_table, table_path
from barloom.sources.watchlists import filter_watched_symbols, watched_symbols
from barloom.workspace import materialize, new_scratch_path, generate_unique_suffix


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "time_series")


def _read_unique_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_bars(_rows(spark, data_dir))


def _load_settings(spark: SparkSession, data_dir: str) -> settings.Settings:
    return settings.read_settings(read_table(spark, data_dir, "app_settings"))


def _get_lake(spark: SparkSession, root: str | None) -> Lake:
    return Lake.under(spark, root or new_scratch_path(spark, "lake"))


def _get_warehouse(
    spark: SparkSession, root: str | None, database: str | None
) -> warehouse.Warehouse:
    database = database or f"barloom_{generate_unique_suffix()}"
    return warehouse.Warehouse(
        spark, database, root or new_scratch_path(spark, "warehouse")
    )


def _ingest_route(
    spark: SparkSession, data_dir: str, root: str | None, route: str
) -> DataFrame:
    responses = read_table(spark, data_dir, "provider_replies")
    watchlists = read_table(spark, data_dir, "watchlists")
    lake = _get_lake(spark, root)
    landing_zone = ingest.ingest(
        responses, watchlists, _load_settings(spark, data_dir), lake, [route]
    )
    return landing_zone.landed_lines(route)


def ingest_incremental(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the previous day's bars from intraday responses for watched symbols."""
    return _ingest_route(spark, data_dir, root, INTRADAY_ROUTE)


def ingest_initial(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the full monthly history of watched symbols."""
    return _ingest_route(spark, data_dir, root, MONTHLY_ROUTE)


def ingest_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill watched symbols' bars missing from the first store, using retained responses."""
    responses = read_table(spark, data_dir, "provider_replies")
    watchlists = read_table(spark, data_dir, "watchlists")
    landing_zone = ingest.LandingZone(spark, _get_lake(spark, root).first_store)
    return ingest.backfill(responses, watchlists, _rows(spark, data_dir), landing_zone)


def symbol_mart_publish(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Aggregate each symbol's full history and publish it to the gold layer and search index."""
    return publish.publish_symbol_mart(
        _rows(spark, data_dir),
        _load_settings(spark, data_dir),
        _get_lake(spark, root),
        run_time or datetime.now(),
    )


def daily_mart_publish(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate bars by symbol and day and publish them to the gold layer and search index."""
    raw_bars = _rows(spark, data_dir)
    return publish.publish_daily_mart(
        raw_bars, _load_settings(spark, data_dir), _get_lake(spark, root)
    )


def symbol_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the symbol mart as it would be published now, without writing anything."""
    interval_minutes = _load_settings(spark, data_dir).validated().interval_minutes
    return summary.symbol_mart(_read_unique_bars(spark, data_dir), interval_minutes)


def daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mart as it would be published now, without writing anything."""
    interval_minutes = _load_settings(spark, data_dir).validated().interval_minutes
    return summary.daily_mart(_read_unique_bars(spark, data_dir), interval_minutes)


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Ingest responses, rebuild and publish the symbol mart, and report new bars per symbol.

    If ``run_time`` is omitted, resume the last run if it was interrupted; otherwise start one now.
    """
    mart = NightlyRun.begin(
        _get_lake(spark, root), _load_settings(spark, data_dir), run_time
    ).run(
        read_table(spark, data_dir, "provider_replies"),
        read_table(spark, data_dir, "watchlists"),
        history=lambda _: _rows(spark, data_dir),
    )
    return mart.select(
        "symbol", "new_bars", "total_volume", "opening_rate", "closing_rate", "date"
    )


def store_cutover_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutover: datetime = datetime(2024, 3, 17),
    second_run: datetime = datetime(2024, 3, 22),
    search_store: str | None = None,
    url: str | None = None,
    driver: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Run the nightly job on the first store, switch ``object_storage``, then run on the second.

    Settings are stored under ``root``, or in the database at ``url``. Volumes and dates are read
    back from both gold snapshots.
    """
    root = root or new_scratch_path(spark, "cutover")
    settings_table = FolderSettings(spark, root)
    if url:
        settings_table = DatabaseSettings(Database.connect(spark, url, driver, user))
    if not settings_table.exists():
        settings_table.seed(settings.seed(spark))

    def run_nightly_job(
        storage: str, run_time: datetime, **fetch_bounds: datetime
    ) -> DataFrame:
        target_options = {
            "search_store": search_store,
            "url": url,
            "driver": driver,
            "user": user,
        }
        report = operations.run_night(
            spark, data_dir, root, run_time, **fetch_bounds, **target_options
        )
        gold_snapshot = spark.read.parquet(
            Lake.under(spark, root).snapshot_path(storage, run_time)
        )
        return gold_snapshot.join(report.select("symbol", "new_bars"), "symbol").select(
            F.lit(storage).alias("object_storage"),
            "symbol",
            "new_bars",
            "total_volume",
            "date",
        )

    before_cutover = run_nightly_job(settings.HDFS, cutover, fetched_before=cutover)
    settings_table.change("object_storage", settings.S3)
    return before_cutover.union(
        run_nightly_job(settings.S3, second_run, fetched_from=cutover)
    )


def raw_layer_replay(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    second_landing: datetime = datetime(2024, 3, 15, 2),
) -> DataFrame:
    """Ingest responses in two batches, updating the keyed tables from the raw layer alone."""
    responses = read_table(spark, data_dir, "provider_replies")
    routed_responses = route_replies(
        responses, read_table(spark, data_dir, "watchlists"), ingest.ROUTES
    )
    landing_zone = ingest.LandingZone(spark, _get_lake(spark, root).first_store)

    def replay_route(route: str) -> DataFrame:
        raw_folder = landing_zone.raw_folder(route)
        is_monthly = route == MONTHLY_ROUTE
        bars = replay.replay(
            raw_folder, f"{landing_zone.store}/keyed/{route}", by_day=not is_monthly
        ).read()
        audit_columns = (
            "reply_id",
            F.col("fetched_at").alias("loaded_at"),
            "deliveries",
        )
        return bars.select(
            F.lit(is_monthly).alias("is_monthly"), *BAR_COLUMNS, *audit_columns
        )

    in_first_batch = F.col("fetched_at") < time_literal(second_landing)
    for batch_filter in (in_first_batch, ~in_first_batch):
        landing_zone.land(routed_responses.filter(batch_filter))
        intraday, monthly = map(replay_route, ingest.ROUTES)
    return intraday.union(monthly)


def raw_volume_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sum raw volume by symbol from bronze lines and write a sorted text report."""
    lines = volume_report.data_lines(read_table(spark, data_dir, "bronze_lines"))
    return volume_report.write_report(
        lines, root or new_scratch_path(spark, "volume-report")
    )


def warehouse_init(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write the first store as raw CSV, initialise the warehouse over it and read the bar view."""
    dwh = _get_warehouse(spark, root, database)
    raw_folder = RawFolder(spark, f"{dwh.root}/bronze")
    raw_folder.add_snapshot(_rows(spark, data_dir), "time_series")
    return dwh.initialise(raw_folder.path).bars()


def keyed_table_build(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write each bar's latest record to the keyed table and point the warehouse bar view at it."""
    dwh = _get_warehouse(spark, root, database)
    dwh.declare_stored(
        "keyed", keyed_table.build(_rows(spark, data_dir), f"{dwh.root}/keyed")
    )
    dwh.point_view("keyed", drop_repeats=False, extra_columns=["arrival_id"])
    return dwh.bars()


def keyed_table_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the keyed table from the first store and upsert the second store's rows into it."""
    root = root or new_scratch_path(spark, "keyed")
    keyed_table.build(_rows(spark, data_dir), root)
    merged = keyed_table.upsert_batch(
        read_table(spark, data_dir, "time_series_s3"), root
    )
    return merged.select(*BAR_COLUMNS, "loaded_at", "outcome")


def storage_switch(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Switch the warehouse to the second store and compare the bar view before and after."""
    dwh = _get_warehouse(spark, root, database)
    first_table = warehouse.FIRST_STORE_TABLE
    second_table = warehouse.SECOND_STORE_TABLE
    dwh.store_settings(read_table(spark, data_dir, "app_settings"))
    dwh.declare_parquet_store(first_table, table_path(data_dir, "time_series"))
    dwh.point_view(first_table)
    bars_before = dwh.bars()

    dwh.declare_parquet_store(second_table, table_path(data_dir, "time_series_s3"))
    dwh.switch_store(second_table, settings.S3)
    storage = F.lit(settings.read_settings(dwh.settings()).object_storage)
    return warehouse.compare_views(bars_before, dwh.bars()).withColumn(
        "object_storage", storage
    )


def search_index_export(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_run: date = date(2024, 3, 1),
) -> DataFrame:
    """Export the symbol mart as of ``first_run``, then the current mart, to the same index."""
    raw_bars = _rows(spark, data_dir)
    index = _get_lake(spark, root).index(publish.SYMBOL_MART)
    snapshots = (
        raw_bars.filter(F.col("loaded_at") < time_literal(first_run)),
        raw_bars,
    )
    for run_no, snapshot in enumerate(snapshots, start=1):
        mart = materialize(summary.symbol_mart(deduplicate_bars(snapshot)))
        index.export(mart.select(F.lit(run_no).alias("run_no"), "*"))
    return index.documents()


def previous_day_mart(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 3, 15),
    days_back: int = 1,
) -> DataFrame:
    """Aggregate one past day by symbol, including both midnight boundaries."""
    return mart_views.build_past_day_mart(_rows(spark, data_dir), as_of, days_back)


def watched_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated bars for symbols on any watchlist."""
    watchlists = read_table(spark, data_dir, "watchlists")
    return deduplicate_bars(
        filter_watched_symbols(
            _rows(spark, data_dir), watchlists, spread_by="arrival_id"
        )
    )


def recent_days_view(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 3, 16),
    days: int = 5,
    sort_by: Sequence[str] = mart_views.DEFAULT_SORT_ORDER,
) -> DataFrame:
    """Return the most recent days of the daily mart, ordered by ``sort_by``."""
    return mart_views.build_recent_days_mart(
        _rows(spark, data_dir), as_of, days, sort_by
    )


def mart_rows_per_date(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count symbols per date in the daily mart, publishing it only if it does not exist."""
    lake = _get_lake(spark, root)
    app_settings = _load_settings(spark, data_dir).validated()
    table = publish.get_daily_mart_table(lake, app_settings.object_storage)
    if not table.exists():
        publish.publish_daily_mart(_rows(spark, data_dir), app_settings, lake)
    return mart_views.count_rows_per_date(table.read())


def period_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the mart up to weeks, months and quarters."""
    return summary.build_period_mart(_read_unique_bars(spark, data_dir))


def bar_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each deduplicated bar with its symbol's opening and closing rates and extremes."""
    raw_bars = _rows(spark, data_dir)
    return summary.with_symbol_extremes(
        deduplicate_bars(raw_bars), HotKeys.find(raw_bars, ["symbol"])
    )


def daily_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    since: date = date(2024, 3, 9),
) -> DataFrame:
    """Build the daily mart from rows loaded before ``since``, then apply the rest incrementally."""
    raw_bars = _rows(spark, data_dir)
    path = root or new_scratch_path(spark, "daily-mart")
    is_delta = F.col("loaded_at") >= time_literal(since)
    mart_refresh.rebuild(raw_bars.filter(~is_delta), path)
    return mart_refresh.refresh(
        raw_bars.filter(~is_delta), raw_bars.filter(is_delta), path
    )


def store_consolidation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Archive deduplicated bars from both stores and return a daily reconciliation report."""
    s3_bars = read_table(spark, data_dir, "time_series_s3")
    return archive.consolidate(
        _rows(spark, data_dir), s3_bars, root or new_scratch_path(spark, "archive")
    )


def bronze_typed_scan(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load bronze CSV lines into the typed table, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "bronze_lines")
    return bronze.read_accepted_bars(
        bronze.load_lines(lines, root or new_scratch_path(spark, "typed"))
    )


def bronze_arrivals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse bronze CSV lines into typed rows with a load time and a stable arrival ID.

    If a file name has no load time, each bar's own timestamp is used instead.
    """
    root = root or new_scratch_path(spark, "arrivals")
    typed_table = bronze.load_lines(
        read_table(spark, data_dir, "bronze_lines"), f"{root}/typed"
    )
    return arrivals.admit(
        arrivals.arrivals_from_files(typed_table.read()), f"{root}/arrivals"
    )


def bronze_rejects(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store each rejected bronze line with its file, byte offset and first validation error."""
    rejects = bronze.rejected_lines(read_table(spark, data_dir, "bronze_lines"))
    return (
        StoredTable(spark, root or new_scratch_path(spark, "rejects"))
        .replace(rejects)
        .read()
    )


def bronze_untyped_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read files that have a valid header, keeping every field as a string."""
    return bronze.extract_text_fields(read_table(spark, data_dir, "bronze_lines"))


def bronze_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of bronze files and flag those with duplicate content."""
    return bronze.build_file_manifest(read_table(spark, data_dir, "bronze_lines"))


def database_extract(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str | None = None,
    driver: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Load deduplicated bars into a relational database and extract them by date range."""
    target_db = (
        Database.connect(spark, url, driver, user)
        if url
        else extract.get_session_database(spark)
    )
    bars = deduplicate_bars(_rows(spark, data_dir))
    return extract.load_and_extract(
        bars, target_db, table or f"bars_{generate_unique_suffix()}"
    )


def settings_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective settings as typed columns, with the number of watched symbols."""
    app_settings = _load_settings(spark, data_dir)
    return watched_symbols(read_table(spark, data_dir, "watchlists")).agg(
        F.lit(app_settings.interval_minutes).cast("int").alias("interval_minutes"),
        F.lit(app_settings.object_storage).alias("object_storage"),
        F.lit(app_settings.load_mode).alias("load_mode"),
        F.count("*").alias("watched_symbols"),
        F.lit(app_settings.is_valid).alias("is_valid"),
    )
