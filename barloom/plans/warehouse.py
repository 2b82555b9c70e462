"""Warehouse layer: catalog tables over the stores, a stable bar view, and the settings table.

Consumers query only the view. Switching to another store or to the keyed table repoints it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom import files
from barloom.functions.csv_text import steps_as_query
from barloom.schema import (
    ARRIVAL_SCHEMA,
    BAR_COLUMNS,
    CSV_COLUMNS,
    CSV_OPTIONS,
    CSV_SCHEMA,
)
from barloom.sinks.raw import SNAPSHOT_NAME_PATTERN
from barloom.sinks.settings_table import SETTINGS_TABLE, FolderSettings
from barloom.sinks.table import StoredTable
from barloom.sources import settings
from barloom.sources.bar_text import INTRADAY, build_line_parsing_steps
from barloom.sources.raw_csv import LINE_STEPS, SCAN_COLUMNS, TEXT_OPTIONS

BAR_VIEW = "bars"
FIRST_STORE_TABLE = "first_store"
SECOND_STORE_TABLE = "second_store"

_IN_SNAPSHOT = f"rlike(_metadata.file_path, '/{SNAPSHOT_NAME_PATTERN}/[^/]*$')"
_IS_FIRST_LINE = (
    "split_start = 0 "
    "AND row_number() OVER (PARTITION BY file_path, split_start ORDER BY read_order) = 1"
)


def _quoted(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n")
    return f"'{escaped}'"


def _format_options_clause(options: dict[str, str]) -> str:
    return f"OPTIONS ({', '.join(f'{key} {_quoted(value)}' for key, value in options.items())})"


@dataclass(frozen=True)
class Warehouse:
    """A database in the session catalog. Tables are external, so dropping one keeps its files."""

    spark: SparkSession
    database: str
    root: str

    def __post_init__(self) -> None:
        if not self.database.isidentifier():
            raise ValueError(f"Not a plain database name: {self.database!r}")

    def initialise(self, raw_folder: str) -> Warehouse:
        """Create or replace the table over a raw CSV directory, the bar view and default settings."""
        self.declare_csv_store(FIRST_STORE_TABLE, raw_folder)
        self.point_view(FIRST_STORE_TABLE)
        self.store_settings(settings.seed(self.spark))
        return self

    def switch_store(self, table: str, storage: str) -> None:
        """Route future loads to ``storage`` and point the bar view at the registered ``table``."""
        self.change_setting("object_storage", storage)
        self.point_view(table)

    def declare_csv_store(self, name: str, path: str) -> None:
        """Register a typed view of the intraday bars in all CSV files with headers under ``path``.

        Ingested files are parsed line by line using the ``bar_text`` rules, and ``<name>_lines``
        exposes each data line with its kind and rejection reason. Snapshots written by ``RawFolder``
        are read back unchanged; a malformed snapshot raises an error.
        """
        strict_options = {
            **CSV_OPTIONS,
            "recursiveFileLookup": "true",
            "mode": "FAILFAST",
        }
        self._declare(
            f"{name}_snapshots",
            f"({CSV_SCHEMA}) USING csv {_format_options_clause(strict_options)}",
            path,
        )
        self._declare(
            f"{name}_text",
            f"(value string) USING text {_format_options_clause(TEXT_OPTIONS)}",
            path,
        )

        text_sql = f"(SELECT *, _metadata FROM {self._name(f'{name}_text')} WHERE NOT {_IN_SNAPSHOT})"
        lines_sql = steps_as_query(
            text_sql,
            [SCAN_COLUMNS, *LINE_STEPS, ["*", f"{_IS_FIRST_LINE} AS is_first"]],
        )
        data_lines_sql = f"(SELECT * FROM {lines_sql} WHERE NOT is_first)"
        self._define(
            f"{name}_lines",
            steps_as_query(data_lines_sql, build_line_parsing_steps(["file_name"])),
        )
        header_by_column = {
            column: f"`{header}`" for header, column in CSV_COLUMNS.items()
        }
        self._define(
            name,
            f"SELECT {', '.join(BAR_COLUMNS)} FROM {self._name(f'{name}_lines')} WHERE kind = '{INTRADAY}' "
            f"UNION ALL SELECT {', '.join(header_by_column[column] for column in BAR_COLUMNS)} "
            f"FROM {self._name(f'{name}_snapshots')} WHERE {_IN_SNAPSHOT}",
        )

    def declare_parquet_store(self, name: str, path: str) -> None:
        """Register a typed external table over ingested rows stored as Parquet."""
        self._declare(name, f"({ARRIVAL_SCHEMA}) USING parquet", path)

    def declare_stored(self, name: str, table: StoredTable) -> None:
        """Register the current version of a day-partitioned table, with one partition per day.

        Each day must be in a single directory. Re-register the table after a merge to see changes.
        """
        version = table.version()
        schema_ddl = table.read([]).schema.toDDL()
        self._declare(
            name,
            f"({schema_ddl}, day date) USING parquet PARTITIONED BY (day)",
            table.path,
        )
        root = files.qualify_path(self.spark, table.path)
        partitions = [
            f"PARTITION (day = {_quoted(day)}) LOCATION {_quoted(f'{root}/{folder}')}"
            for day, (folder,) in version.folders.items()
        ]
        if partitions:
            self.spark.sql(f"ALTER TABLE {self._name(name)} ADD {' '.join(partitions)}")

    def point_view(
        self, table: str, drop_repeats: bool = True, extra_columns: Sequence[str] = ()
    ) -> None:
        """Point the bar view at a registered table, deduplicating if ``drop_repeats`` is set."""
        projection = f"{'DISTINCT' if drop_repeats else 'ALL'} {', '.join((*BAR_COLUMNS, *extra_columns))}"
        self._define(BAR_VIEW, f"SELECT {projection} FROM {self._name(table)}")

    def bars(self) -> DataFrame:
        """Refresh and return the bar view, including files ingested since the last read."""
        self.spark.catalog.refreshTable(self._name(BAR_VIEW))
        return self.spark.table(self._name(BAR_VIEW))

    def settings(self) -> DataFrame:
        """Return the settings change history."""
        return FolderSettings(self.spark, self.root).changes()

    def change_setting(self, key: str, value: str) -> None:
        """Update one setting, leaving the others unchanged."""
        self.store_settings(settings.with_setting(self.settings(), key, value))

    def store_settings(self, changes: DataFrame) -> None:
        """Overwrite and register the deployment's settings table, which nightly runs also use."""
        settings_store = FolderSettings(self.spark, self.root)
        settings_store.seed(changes)
        ((folder,),) = settings_store.table.version().folders.values()
        definition = f"({changes.schema.toNullable().toDDL()}) USING parquet"
        self._declare(
            SETTINGS_TABLE, definition, f"{settings_store.table.path}/{folder}"
        )

    def _define(self, view: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._name(view)} AS {query}")

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _location(self, path: str) -> str:
        return f"LOCATION {_quoted(files.qualify_path(self.spark, path))}"

    def _declare(self, table: str, definition: str, path: str) -> None:
        qualified_name = self._name(table)
        catalog = self.spark.catalog
        database_location = self._location(self.root)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` {database_location}"
        )
        if catalog.tableExists(qualified_name):
            if catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} is not an external table; dropping it could lose data."
                )
            self.spark.sql(f"DROP TABLE {qualified_name}")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} {definition} {self._location(path)}"
        )


def compare_views(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the bar count and total volume per symbol before and after a storage switch."""
    sides = ("before", "after")
    combined = before.withColumn("side", F.lit("before")).unionByName(
        after.withColumn("side", F.lit("after"))
    )
    side, volume = F.col("side"), F.col("volume")
    return (
        combined.filter(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            *[F.count_if(side == name).alias(f"bars_{name}") for name in sides],
            *[
                F.sum(F.when(side == name, volume)).alias(f"volume_{name}")
                for name in sides
            ],
        )
    )
