"""A versioned table with atomic overwrite, append and upsert.

Plain Parquet has no transactions, and Spark cannot overwrite a path it is reading. So every write
is an ordinary Spark write into a new folder, followed by a small manifest file that lists the
active folders::

    <table>/000002-5f0c1d2e3a4b/day=2024-03-14/part-*.parquet
    <table>/_versions/000002.json

A job that fails before committing the manifest leaves the previous version readable. An upsert
rewrites only the affected partitions, or only the affected rows in a keyed table. Concurrent writes
are not supported. Superseded folders remain for active readers until a retention job deletes them.
"""

from __future__ import annotations

import dataclasses
import json
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom import files
from barloom.functions.clock import day_of
from barloom.operators.pruning import around_keys_of
from barloom.workspace import generate_unique_suffix

# A partition of a keyed table is compacted when it spans more folders than this.
MAX_FOLDERS = 16

_UNPARTITIONED = "all"


@dataclass(frozen=True)
class Version:
    """The contents of a manifest file. Folders are relative to the table and listed by partition.

    ``written`` lists the folders of the most recently added rows, and ``write_number`` is the
    version that added them.
    """

    number: int = 0
    last_batch: int | None = None
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    written: dict[str, list[str]] = field(default_factory=dict)
    write_number: int = 0
    key: Sequence[str] = ()

    def covers(self, batch: int | None) -> bool:
        """Return whether this version includes the given micro-batch or a later one."""
        return (
            batch is not None
            and self.last_batch is not None
            and batch <= self.last_batch
        )


@dataclass(frozen=True)
class StoredTable:
    """A table under ``path``, with optional partitions that are read and overwritten separately.

    Attributes:
        by_day: a timestamp or date column used to partition by calendar day.
        by_value: a low-cardinality partition column with simple values.
        order: columns by which the rows are sorted across all files of a write.
        key: key columns, which must determine a row's partition. Later writes supersede earlier
            rows with the same key.
    """

    spark: SparkSession
    path: str
    by_day: str | None = None
    by_value: str | None = None
    order: Sequence[str] = ()
    key: Sequence[str] = ()
    file_format: str = "parquet"

    def version(self) -> Version:
        """Return the current version; its number is 0 if nothing has been written."""
        manifest_names = files.list_names(self.spark, f"{self.path}/_versions")
        if not manifest_names:
            return Version()
        latest_number = max(int(name.removesuffix(".json")) for name in manifest_names)
        return Version(
            **json.loads(files.read_text(self.spark, self._pointer(latest_number)))
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version().number > 0

    def has_batch(self, batch: int | None) -> bool:
        """Return whether the given micro-batch has already been applied."""
        return self.version().covers(batch)

    def parts(self) -> list[str]:
        """List the partitions that contain rows."""
        return sorted(self.version().folders)

    def parts_of(self, df: DataFrame) -> list[str]:
        """List the distinct partition values in ``df``: at most one per calendar day."""
        values_df = df.select(self._part().alias("part")).distinct()
        return sorted(
            row[0] for row in values_df.select(F.col("part").cast("string")).collect()
        )

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        version = self.version()
        return self._scan(version, version.folders, parts)

    def read_around(
        self, df: DataFrame, key: Sequence[str], parts: Iterable[str]
    ) -> DataFrame:
        """Read the given partitions, pruned to the keys in ``df``. Some other keys may remain."""
        version, parts = self.version(), sorted(parts)
        if self.by_day:
            df = df.filter(self._part().cast("string").isin(parts))
        prune = partial(around_keys_of, other=df, key=key)
        return self._scan(version, version.folders, parts, prune)

    def read_last_write(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the rows added by the most recent write."""
        version = self.version()
        return self._scan(version, version.written, parts)

    def append(self, df: DataFrame, batch: int | None = None) -> StoredTable:
        """Append rows. Like every write, this is skipped if ``batch`` has already been applied."""
        self.replace(df, parts=(), batch=batch)
        folders = self.version().folders if self.key else {}
        fragmented_parts = [
            part for part, names in folders.items() if len(names) > MAX_FOLDERS
        ]
        return self.compact(fragmented_parts) if fragmented_parts else self

    def replace(
        self,
        df: DataFrame,
        parts: Iterable[str] | None = None,
        batch: int | None = None,
    ) -> StoredTable:
        """Overwrite the given partitions, or the whole table, with ``df``."""
        current = self.version()
        if current.covers(batch):
            return self
        if current.number and list(current.key) != list(self.key):
            raise ValueError(f"{self.path} has the key {current.key}, not {self.key}.")
        replaced = set(current.folders if parts is None else parts)
        folders = {
            part: names
            for part, names in current.folders.items()
            if part not in replaced
        }
        number = current.number + 1
        written = self._write(df, number)
        for part, names in written.items():
            folders[part] = folders.get(part, []) + names
        last_batch = current.last_batch if batch is None else batch
        schema = df.schema.jsonValue()
        return self._commit(
            Version(number, last_batch, schema, folders, written, number, self.key)
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: int | None = None,
        touched: Iterable[str] | None = None,
    ) -> StoredTable:
        """Write ``merge_fn(existing rows, df)``, or ``df`` as is if the table does not exist yet.

        A keyed table merges and rewrites only the rows left after pruning to the keys in ``df``.
        Otherwise, the affected partitions are rewritten in full. Passing those partitions as
        ``touched`` avoids an extra scan of ``df``.
        """
        if self.has_batch(batch) or not self.exists():
            return self.replace(df, batch=batch)
        if touched is None:
            touched = (
                self.parts_of(df) if self.by_day or self.by_value else self.parts()
            )
        if self.key:
            existing_df = self.read_around(
                df, self.key, set(touched) & set(self.parts())
            )
            return self.append(merge_fn(existing_df, df), batch)
        return self.replace(merge_fn(self.read(touched), df), touched, batch)

    def upsert(
        self, df: DataFrame, key: Sequence[str], sequence_col: str | None = None
    ) -> StoredTable:
        """Upsert ``df``, which must be unique by ``key``.

        An existing row is retained if it has a higher value in ``sequence_col``.
        """
        precedence = [F.desc(name) for name in (sequence_col, "_is_incoming") if name]
        row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*precedence))

        def merge_latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            combined = incoming_df.withColumn("_is_incoming", F.lit(True)).unionByName(
                existing_df.withColumn("_is_incoming", F.lit(False)),
                allowMissingColumns=True,
            )
            return (
                combined.withColumn("_place", row_number)
                .filter("_place = 1")
                .select(*df.columns)
            )

        return self.merge(df, merge_latest)

    def compact(self, parts: Iterable[str] | None = None) -> StoredTable:
        """Compact all or some partitions into one folder each. ``read_last_write`` is unchanged."""
        current = self.version()
        compacted = self._write(self.read(parts), current.number + 1)
        folders = compacted if parts is None else current.folders | compacted
        return self._commit(
            dataclasses.replace(current, number=current.number + 1, folders=folders)
        )

    def superseded_folders(self) -> list[str]:
        """List folders from earlier or aborted writes that the current version does not use."""
        version = self.version()
        referenced = chain(*version.folders.values(), *version.written.values())
        in_use = {name.partition("/")[0] for name in referenced}
        return [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if (match := re.fullmatch("([0-9]{6,})-[0-9a-f]+", name))
            and int(match[1]) <= version.number
            and name not in in_use
        ]

    def _pointer(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:06d}.json"

    def _commit(self, version: Version) -> StoredTable:
        manifest_json = json.dumps(dataclasses.asdict(version))
        files.create_text(self.spark, self._pointer(version.number), manifest_json)
        return self

    def _part(self) -> Column:
        return day_of(self.by_day) if self.by_day else F.col(self.by_value)

    def _write(self, df: DataFrame, version_number: int) -> dict[str, list[str]]:
        folder_name = f"{version_number:06d}-{generate_unique_suffix()}"
        output_path = f"{self.path}/{folder_name}"
        partition_cols = ["day"] if self.by_day else ["part"] if self.by_value else []
        if self.key:
            df = df.withColumn("_write", F.lit(version_number))
        if partition_cols:
            df = df.withColumn(partition_cols[0], self._part())
        if self.order:
            df = df.repartitionByRange(*self.order).sortWithinPartitions(
                *partition_cols, *self.order
            )
        elif self.by_day:
            # Rebalance to write a small day as one file and spread a large day over many tasks.
            df = df.hint("rebalance", "day")
        df.write.format(self.file_format).partitionBy(partition_cols).save(output_path)
        if not partition_cols:
            return {_UNPARTITIONED: [folder_name]}
        partition_dirs = files.list_names(self.spark, output_path)
        return {
            name.partition("=")[2]: [f"{folder_name}/{name}"] for name in partition_dirs
        }

    def _scan(
        self,
        version: Version,
        folders: dict[str, list[str]],
        parts: Iterable[str] | None,
        prune: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")

        def load(partitions: set[str], schema: StructType) -> DataFrame:
            paths = [
                f"{self.path}/{name}"
                for part in sorted(partitions)
                for name in folders[part]
            ]
            return prune(
                self.spark.read.schema(schema).format(self.file_format).load(paths)
            )

        selected_parts = folders.keys() & set(folders if parts is None else parts)
        merge_parts = {
            part for part in selected_parts if version.key and len(folders[part]) > 1
        }
        df = load(selected_parts - merge_parts, StructType.fromJson(version.schema))
        if not merge_parts:
            return df
        rank = F.rank().over(Window.partitionBy(*version.key).orderBy(F.desc("_write")))
        versions_df = load(
            merge_parts, StructType.fromJson(version.schema).add("_write", "integer")
        )
        return df.union(
            versions_df.withColumn("_age", rank).filter("_age = 1").select(*df.columns)
        )
