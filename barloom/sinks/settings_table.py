"""File and database backends for an installation's settings table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barloom.sinks.table import StoredTable
from barloom.sources.database import Database
from barloom.sources.settings import with_setting

SETTINGS_TABLE = "settings"

_COLUMNS = ("change_id", "setting_key", "setting_value")
_TEXT_TYPES = "setting_key VARCHAR(255), setting_value VARCHAR(4000)"


@dataclass(frozen=True)
class FolderSettings:
    """Settings stored under an installation's ``root`` and also registered in its warehouse."""

    spark: SparkSession
    root: str

    @property
    def table(self) -> StoredTable:
        """The table that stores the change history."""
        return StoredTable(self.spark, f"{self.root}/{SETTINGS_TABLE}")

    def exists(self) -> bool:
        """Return whether the table has been seeded."""
        return self.table.exists()

    def changes(self) -> DataFrame:
        """Return the change history."""
        return self.table.read()

    def seed(self, changes: DataFrame) -> None:
        """Seed the table from a change history. It is small, so write one file sorted by key."""
        self.table.replace(
            changes.coalesce(1).sortWithinPartitions("setting_key", "change_id")
        )

    def change(self, key: str, value: str) -> None:
        """Set one key, leaving the others unchanged."""
        self.seed(with_setting(self.changes(), key, value))


@dataclass(frozen=True)
class DatabaseSettings:
    """Settings stored in a relational database, with the same interface as ``FolderSettings``."""

    database: Database

    def exists(self) -> bool:
        """Return whether the table has been seeded."""
        return self.database.has_table(SETTINGS_TABLE)

    def changes(self) -> DataFrame:
        """Return the change history."""
        return self.database.read_table(SETTINGS_TABLE).select(*_COLUMNS)

    def seed(self, changes: DataFrame) -> None:
        """Create the table from a change history."""
        self.database.append(changes, SETTINGS_TABLE, _TEXT_TYPES)

    def change(self, key: str, value: str) -> None:
        """Set one key, leaving the others unchanged."""
        new_changes = with_setting(self.changes(), key, value).subtract(self.changes())
        self.database.append(new_changes, SETTINGS_TABLE, _TEXT_TYPES)
