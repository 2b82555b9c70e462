"""Entry points for a deployment whose stores, raw files and database are in separate locations.

A deployment's ``root`` holds its settings table and, unless overridden, its two stores and its
search folder. ``connector`` is the Spark data source for a search service, configured through
``connector_options`` such as ``es.mapping.id=doc_id``; ``{index}`` is replaced by the index name.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.clock import time_literal
from barloom.operators.summary import DEFAULT_INTERVAL_MINUTES
from barloom.plans import arrivals, bronze, ingest, publish, volume_report, warehouse
from barloom.plans.nightly import NightlyRun
from barloom.sinks.lake import Lake
from barloom.sinks.search import Connector
from barloom.sinks.settings_table import DatabaseSettings, FolderSettings
from barloom.sources.bar_text import INTRADAY
from barloom.sources.database import Database
from barloom.sources.raw_csv import read_lines, stream_files
from barloom.sources.replies import read_reply_files
from barloom.sources.settings import HDFS, S3, Settings, read_settings
from barloom.sources.tables import read_table
from barloom.streaming.unique_bars import CsvDailyMart
from barloom.workspace import materialize


def _load_settings(
    spark: SparkSession, root: str, data_dir: str, database: Database | None = None
) -> Settings:
    """Load the deployment's settings, falling back to the input table if it has none."""
    if database:
        return read_settings(DatabaseSettings(database).changes())
    if (folder_settings := FolderSettings(spark, root)).exists():
        return read_settings(folder_settings.changes())
    return read_settings(read_table(spark, data_dir, "app_settings"))


def run_night(
    spark: SparkSession,
    data_dir: str,
    root: str,
    run_time: datetime | None = None,
    fetched_from: datetime | None = None,
    fetched_before: datetime | None = None,
    first_store: str | None = None,
    second_store: str | None = None,
    search_store: str | None = None,
    connector: str | None = None,
    connector_options: Sequence[str] = (),
    url: str | None = None,
    driver: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Run the nightly job against the configured store, or resume a failed run.

    Settings are read from the database at ``url`` if given. Historical bars come from
    ``time_series`` for the first store and ``time_series_s3`` for the second.
    """
    settings = _load_settings(
        spark, root, data_dir, url and Database.connect(spark, url, driver, user)
    )
    search_connector = Connector.named(connector, connector_options)
    lake = Lake.under(
        spark, root, first_store, second_store, search_store, search_connector
    )
    replies_df = read_table(spark, data_dir, "provider_replies")
    if fetched_from:
        replies_df = replies_df.filter(
            F.col("fetched_at") >= time_literal(fetched_from)
        )
    if fetched_before:
        replies_df = replies_df.filter(
            F.col("fetched_at") < time_literal(fetched_before)
        )

    def read_history(storage: str) -> DataFrame:
        return read_table(
            spark, data_dir, "time_series" if storage == HDFS else "time_series_s3"
        )

    watchlists = read_table(spark, data_dir, "watchlists")
    return NightlyRun.begin(lake, settings, run_time).run(
        replies_df, watchlists, read_history
    )


def land_replies(
    spark: SparkSession,
    data_dir: str,
    root: str,
    reply_folder: str | None = None,
    first_store: str | None = None,
    second_store: str | None = None,
) -> DataFrame:
    """Ingest new replies using the configured load mode and store; return line counts per reply.

    Replies are read from the files under ``reply_folder`` if given, otherwise from the input table.
    """
    if reply_folder:
        replies_df = read_reply_files(spark, reply_folder)
    else:
        replies_df = read_table(spark, data_dir, "provider_replies")
    landing_zone = ingest.ingest(
        replies_df,
        read_table(spark, data_dir, "watchlists"),
        _load_settings(spark, root, data_dir),
        Lake.under(spark, root, first_store, second_store),
    )
    return ingest.receipts(landing_zone.journal.read_last_write())


def publish_raw_folder(
    spark: SparkSession,
    raw_folder: str,
    root: str,
    run_time: datetime,
    interval_minutes: int = DEFAULT_INTERVAL_MINUTES,
    search_store: str | None = None,
    connector: str | None = None,
    connector_options: Sequence[str] = (),
) -> DataFrame:
    """Publish the symbol mart directly from a folder of landed CSV files.

    Each line is validated once. Intraday bars, monthly bars and rejected lines are stored in
    separate partitions of ``<root>/typed``, with their source files and rejection reasons.
    """
    settings = Settings(interval_minutes).validated()
    search_connector = Connector.named(connector, connector_options)
    lake = Lake.under(
        spark, root, search_store=search_store, connector=search_connector
    )
    typed_table = bronze.load_lines(read_lines(spark, raw_folder), f"{root}/typed")
    return publish.publish_symbol_mart(
        typed_table.read([INTRADAY]), settings, lake, run_time
    )


def follow_raw_folder(
    spark: SparkSession, raw_folder: str, root: str, every: str | None = None
) -> DataFrame:
    """Stream newly landed CSV files into the daily mart, once or on a trigger interval."""
    job = CsvDailyMart(spark, root)
    stream_df = stream_files(spark, raw_folder)
    if every:
        job.start(stream_df, every).awaitTermination()
    return job.catch_up(stream_df)


def publish_from_database(
    spark: SparkSession,
    data_dir: str,
    url: str,
    table: str,
    root: str,
    run_time: datetime,
    first_day: date | None = None,
    driver: str | None = None,
    user: str | None = None,
    connector: str | None = None,
    connector_options: Sequence[str] = (),
) -> DataFrame:
    """Publish the symbol mart from a full database table, read in parallel from ``first_day`` on."""
    num_days = (run_time.date() - first_day).days + 1 if first_day else 0
    partition_bounds = [first_day + timedelta(n) for n in range(num_days)]
    return publish.publish_symbol_mart(
        materialize(
            Database.connect(spark, url, driver, user).read_bars(
                table, partition_bounds
            )
        ),
        _load_settings(spark, root, data_dir),
        Lake.under(
            spark, root, connector=Connector.named(connector, connector_options)
        ),
        run_time,
    )


def report_raw_folder(spark: SparkSession, raw_folder: str, output: str) -> DataFrame:
    """Write the volume report for a folder of raw CSV files."""
    return volume_report.write_folder_report(spark, raw_folder, output)


def import_raw_folder(spark: SparkSession, raw_folder: str, data_dir: str) -> DataFrame:
    """Import new raw CSV files into the input tables; count lines by kind and rejection reason."""
    return (
        arrivals.import_folder(spark, raw_folder, data_dir)
        .groupBy("kind", "reason")
        .count()
    )


def create_warehouse(
    spark: SparkSession, database: str, root: str, raw_folder: str
) -> DataFrame:
    """Create the warehouse over an existing folder of raw CSV files and return its settings."""
    return warehouse.Warehouse(spark, database, root).initialise(raw_folder).settings()


def switch_warehouse(
    spark: SparkSession, database: str, root: str, raw_folder: str
) -> DataFrame:
    """Switch the warehouse and future nightly runs to the second store's raw folder.

    Returns the updated settings.
    """
    data_warehouse = warehouse.Warehouse(spark, database, root)
    data_warehouse.declare_csv_store(warehouse.SECOND_STORE_TABLE, raw_folder)
    data_warehouse.switch_store(warehouse.SECOND_STORE_TABLE, S3)
    return data_warehouse.settings()


def change_setting(
    spark: SparkSession, database: str, root: str, key: str, value: str
) -> DataFrame:
    """Update a deployment setting and return the settings history."""
    data_warehouse = warehouse.Warehouse(spark, database, root)
    data_warehouse.change_setting(key, value)
    return data_warehouse.settings()


def publish_from_warehouse(
    spark: SparkSession,
    database: str,
    root: str,
    run_time: datetime,
    connector: str | None = None,
    connector_options: Sequence[str] = (),
) -> DataFrame:
    """Publish the symbol mart from the warehouse's bar view."""
    data_warehouse = warehouse.Warehouse(spark, database, root)
    lake = Lake.under(
        spark, root, connector=Connector.named(connector, connector_options)
    )
    settings = read_settings(data_warehouse.settings())
    return publish.publish_symbol_mart(data_warehouse.bars(), settings, lake, run_time)
