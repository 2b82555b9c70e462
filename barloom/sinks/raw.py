"""The raw layer: an append-only directory of seven-column CSV loads with headers.

The CSV columns cannot identify the latest version of a bar, so each load has a hidden ``_origins``
lineage table that maps a hash of each line's fields to its source reply and line number.
The table is invisible to readers that only consume the CSV files.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom import files
from barloom.operators.joins import HotKeys
from barloom.schema import CSV_COLUMNS, CSV_OPTIONS
from barloom.sources.bar_text import validate_fields
from barloom.workspace import generate_unique_suffix

# Multiline CSV files are not splittable across tasks, so keep each file near 128 MB.
MAX_LINES_PER_FILE = 2_000_000

# Subdirectory names: the load number or snapshot name, followed by the attempt ID.
LOAD_NAME_PATTERN = "load-([0-9]{6,})-[0-9a-f]{12}"
SNAPSHOT_NAME_PATTERN = "snapshot-([^/]+)-[0-9a-f]{12}"

# When a bar arrives more than once, the last arrival in this sort order takes precedence.
LINEAGE_COLUMNS = ("fetched_at", "reply_id", "line_no")

_LINE_KEY = ("symbol", "line_hash")
_LINEAGE_PATH = "_origins/lines"
_LINEAGE_SCHEMA = "symbol string, line_hash bigint, fetched_at timestamp_ntz, reply_id bigint, line_no int"


def _line_hash() -> Column:
    return F.xxhash64(*[F.coalesce(name, F.lit("")) for name in CSV_COLUMNS.values()])


@dataclass(frozen=True)
class RawFolder:
    """A directory of raw loads and snapshots for one bar interval."""

    spark: SparkSession
    path: str

    def loads(self, after: int | None = None) -> dict[int, str]:
        """Return the paths of completed loads by load number, skipping incomplete attempts."""
        attempts = (
            (int(load_no), path) for load_no, path in self._attempts(LOAD_NAME_PATTERN)
        )
        new_attempts = (
            (load_no, path) for load_no, path in attempts if load_no > (after or 0)
        )
        return {
            load_no: path
            for load_no, path in new_attempts
            if files.is_complete(self.spark, path)
        }

    def add_load(self, lines: DataFrame, load_no: int) -> None:
        """Write the CSV fields and ``LINEAGE_COLUMNS``, unless the load is already complete."""
        if load_no in self.loads(after=load_no - 1):
            return
        load_path = f"{self.path}/load-{load_no:06d}-{generate_unique_suffix()}"
        lineage = lines.withColumn("line_hash", _line_hash()).select(
            *_LINE_KEY, *LINEAGE_COLUMNS
        )
        lineage.write.parquet(f"{load_path}/{_LINEAGE_PATH}")
        self._write_csv(lines, load_path)

    def add_snapshot(self, bars: DataFrame, name: str) -> None:
        """Write typed rows losslessly, including nulls, unless the snapshot is already complete."""
        attempts = (
            path
            for snapshot_name, path in self._attempts(SNAPSHOT_NAME_PATTERN)
            if snapshot_name == name
        )
        if not any(files.is_complete(self.spark, path) for path in attempts):
            self._write_csv(
                bars, f"{self.path}/snapshot-{name}-{generate_unique_suffix()}"
            )

    def read_checked(self, load_paths: Iterable[str]) -> DataFrame:
        """Read the given loads and parse each line into a typed bar or a rejection reason."""
        return validate_fields(self._read_fields(list(load_paths)))

    def read_deliveries(self, load_paths: Iterable[str]) -> DataFrame:
        """Like ``read_checked``, but include each line's ``LINEAGE_COLUMNS``.

        A lineage record whose line is missing from the CSV files does not yield a valid bar.
        """
        load_paths = list(load_paths)
        reader = self.spark.read.schema(_LINEAGE_SCHEMA)
        lineage = reader.parquet(*[f"{path}/{_LINEAGE_PATH}" for path in load_paths])
        lines = (
            self._read_fields(load_paths)
            .distinct()
            .withColumn("line_hash", _line_hash())
        )
        joined = HotKeys.find(lineage, _LINE_KEY).join(
            lineage, lines, F.struct(*LINEAGE_COLUMNS), "left"
        )
        return validate_fields(joined, LINEAGE_COLUMNS)

    def _attempts(self, pattern: str) -> list[tuple[str, str]]:
        matches = (
            re.fullmatch(pattern, name)
            for name in files.list_names(self.spark, self.path)
        )
        return [(match[1], f"{self.path}/{match[0]}") for match in matches if match]

    def _write_csv(self, df: DataFrame, path: str) -> None:
        fields = [
            F.col(column).cast("string").alias(header)
            for header, column in CSV_COLUMNS.items()
        ]
        writer = df.select(*fields).write.options(**CSV_OPTIONS, **files.MARK_SUCCESS)
        writer.option("maxRecordsPerFile", MAX_LINES_PER_FILE).mode("append").csv(path)

    def _read_fields(self, load_paths: list[str]) -> DataFrame:
        """Read fields as strings. This class wrote the files, so malformed records are errors."""
        reader = self.spark.read.schema(
            ", ".join(f"`{header}` string" for header in CSV_COLUMNS)
        )
        fields = reader.options(**CSV_OPTIONS, mode="FAILFAST").csv(load_paths)
        return fields.withColumnsRenamed(CSV_COLUMNS)
