"""Export mart rows as search documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from barloom.sinks.table import StoredTable


def to_documents(mart: DataFrame) -> DataFrame:
    """Add a document ID and cast decimals, which search engines do not support, to doubles.

    The ID is ``<symbol>|<date>``, so a later export replaces a document instead of duplicating it.
    """
    columns = [
        (
            F.col(column.name).cast("double")
            if isinstance(column.dataType, DecimalType)
            else F.col(column.name)
        )
        for column in mart.schema
    ]
    return mart.select(F.concat("symbol", F.lit("|"), "date").alias("doc_id"), *columns)


@dataclass(frozen=True)
class Connector:
    """A Spark data source that writes to a search service.

    Its options should map ``doc_id`` to the document ID. The ``{index}`` placeholder in option
    values is replaced with the index name.
    """

    source: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def named(cls, source: str | None, options: Sequence[str] = ()) -> Connector | None:
        """Build a connector from ``name=value`` options, or return None if no source is given."""
        return (
            cls(source, dict(option.split("=", 1) for option in options))
            if source
            else None
        )

    def send(self, documents: DataFrame, index: str) -> None:
        """Write documents to the search service."""
        options = {
            name: value.replace("{index}", index)
            for name, value in self.options.items()
        }
        documents.write.format(self.source).options(**options).mode("append").save()


@dataclass(frozen=True)
class SearchIndex:
    """A directory of JSON documents, optionally mirrored to a search service."""

    spark: SparkSession
    path: str
    connector: Connector | None = None

    @property
    def table(self) -> StoredTable:
        """The backing table. The date is part of the ID, so a document never changes partition."""
        return StoredTable(self.spark, self.path, by_day="date", file_format="json")

    def export(self, mart: DataFrame, keep_others: bool = True) -> None:
        """Upsert a stored mart's documents by ID, or replace the table if ``keep_others`` is false.

        If the mart has a ``run_no``, replaying an earlier run does not overwrite a later one.
        """
        documents = to_documents(mart)
        # Write the table last, so a restarted run that finds it can skip resending documents.
        if self.connector:
            self.connector.send(documents, self.path.rpartition("/")[2])
        if keep_others:
            version_column = "run_no" if "run_no" in mart.columns else None
            self.table.upsert(documents, ["doc_id"], version_column)
        else:
            self.table.replace(documents)

    def documents(self) -> DataFrame:
        """Return all documents in the index."""
        return self.table.read()
