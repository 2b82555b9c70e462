"""Write bars to a relational database and read them back in parallel, partitioned by day."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from barloom import files
from barloom.operators.pruning import collect_distinct_days
from barloom.sources.database import Database
from barloom.workspace import is_local_mode, materialize, new_scratch_path

URL_SETTING = "spark.barloom.jdbc.url"


def get_session_database(spark: SparkSession) -> Database:
    """Return the session's configured database, falling back to a new embedded one in local mode.

    Embedded Derby ships with Spark and needs no server, but is only accessible within its process.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database.connect(spark, url)
    scratch_uri = urlparse(
        files.qualify_path(spark, new_scratch_path(spark, "database"))
    )
    if not is_local_mode(spark) or scratch_uri.scheme != "file":
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach."
        )
    url = f"jdbc:derby:{scratch_uri.path};create=true"
    return Database(spark, url, symbol_type="VARCHAR(32672)")


def load_and_extract(bars: DataFrame, database: Database, table: str) -> DataFrame:
    """Load bars into a new table and read them back, each with its partition's ``range_date``."""
    bars = materialize(bars)
    database.create_bars(bars, table)
    # If an executor is lost just after committing, the retried write task inserts duplicates.
    (loaded_count,) = database.read_table(
        f"(SELECT COUNT(*) AS n FROM {table}) counted"
    ).first()
    if loaded_count != bars.count():
        raise RuntimeError(
            f"{table} holds {loaded_count} rows for {bars.count()} bars; use a new table."
        )
    return database.read_days(table, collect_distinct_days(bars, "bar_time"))
