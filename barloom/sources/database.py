"""Read and write bars in a relational database over JDBC.

JDBC converts timestamps using the JVM time zone, which shifts those in a daylight saving gap.
Bar times are therefore transferred as ISO strings, which sort chronologically.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.schema import BAR_COLUMNS, CSV_COLUMNS

PASSWORD_SETTING = "spark.barloom.jdbc.password"


def _time_range_predicate(column: str, start: date | None, end: date | None) -> str:
    """Build a predicate for ``[start, end)`` at midnight. A missing bound leaves that side open."""
    bounds = ((">=", start), ("<", end))
    return " AND ".join(f"{column} {op} '{day} 00:00:00'" for op, day in bounds if day)


@dataclass(frozen=True)
class Database:
    """A JDBC connection.

    Attributes:
        properties: Spark's JDBC options, such as ``user`` and ``password``.
        max_writers: the maximum number of concurrent write connections.
        symbol_type: the SQL type of the symbol column in newly created tables.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    max_writers: int = 8
    symbol_type: str = "VARCHAR(4000)"

    @classmethod
    def connect(
        cls,
        spark: SparkSession,
        url: str,
        driver: str | None = None,
        user: str | None = None,
    ) -> Database:
        """Configure a connection by driver class and user, with the password from Spark config."""
        options = {
            "driver": driver,
            "user": user,
            "password": spark.conf.get(PASSWORD_SETTING, None),
        }
        return cls(
            spark, url, {name: value for name, value in options.items() if value}
        )

    def read_table(
        self, table: str, predicates: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table or view with its database schema, using one task per predicate if given."""
        options = {"fetchsize": "10000", **self.properties}
        if predicates is not None:
            predicates = list(predicates) or ["1 = 0"]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def has_table(self, table: str) -> bool:
        """Return whether a table or view with the given unquoted name exists."""
        with self._connection() as connection:
            get_tables = connection.getMetaData().getTables
            return any(
                get_tables(None, None, name, None).next()
                for name in (table, table.upper())
            )

    def read_bars(self, table: str, cuts: Sequence[date] = ()) -> DataFrame:
        """Read all bars in parallel, range-partitioned at midnight on each date in ``cuts``.

        The first and last ranges are unbounded, and an extra partition reads null timestamps. The
        table may use either the bar schema's column names or those of the CSV header.
        """
        time_col = self._time_column(table)
        bounds = [None, *sorted(set(cuts)), None]
        predicates = [
            *(_time_range_predicate(time_col, *pair) for pair in pairwise(bounds)),
            f"{time_col} IS NULL",
        ]
        return self._scan_bars(table, time_col, predicates if cuts else None)

    def read_days(self, table: str, days: Sequence[date]) -> DataFrame:
        """Read the given days in parallel, tagging each bar with its partition's ``range_date``."""
        time_col, days = self._time_column(table), sorted(set(days))
        end_dates = [
            day + timedelta(days=1) if day < date.max else None for day in days
        ]
        bars = self._scan_bars(
            table,
            time_col,
            [_time_range_predicate(time_col, *pair) for pair in zip(days, end_dates)],
        )
        range_date = F.get(F.lit(days).cast("array<date>"), F.spark_partition_id())
        return bars.withColumn("range_date", range_date)

    def append(self, df: DataFrame, table: str, column_types: str) -> None:
        """Insert a few rows in one transaction, creating a missing table with ``column_types``."""
        options = {
            "createTableColumnTypes": column_types,
            **self.properties,
            "numPartitions": "1",
        }
        df.write.jdbc(self.url, table, mode="append", properties=options)

    def create_bars(self, bars: DataFrame, table: str) -> None:
        """Load bars into a new table and index it by time, so daily reads avoid a full scan."""
        options = {
            "createTableColumnTypes": f"symbol {self.symbol_type}, bar_time VARCHAR(26)",
            "numPartitions": str(self.max_writers),
            "batchsize": "10000",
            **self.properties,
        }
        df = bars.select(*BAR_COLUMNS).sortWithinPartitions("bar_time")
        df = df.withColumn("bar_time", F.col("bar_time").cast("string"))
        df.write.jdbc(self.url, table, mode="errorifexists", properties=options)
        index_name = f"{table.rpartition('.')[2]}_by_time"
        self.execute(
            f"CREATE INDEX {index_name} ON {table} ({self._quoted('bar_time')})"
        )

    def execute(self, statement: str) -> None:
        """Execute a SQL statement that returns no rows."""
        with self._connection() as connection:
            connection.createStatement().execute(statement)

    def _connection(self) -> closing:
        jvm = self.spark._jvm
        if driver := self.properties.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver
            )
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(jvm.java.sql.DriverManager.getConnection(self.url, properties))

    def _time_column(self, table: str) -> str:
        columns = self.read_table(table).columns
        return self._quoted("bar_time" if "bar_time" in columns else "timestamp")

    def _scan_bars(
        self, table: str, time_col: str, predicates: Sequence[str] | None
    ) -> DataFrame:
        time_expr = f"CAST({time_col} AS CHAR(29)) AS {self._quoted('clock')}"
        df = self.read_table(
            f"(SELECT t.*, {time_expr} FROM {table} t) bars", predicates
        )
        df = df.withColumn("bar_time", F.col("clock").cast("timestamp_ntz"))
        return df.drop("timestamp").withColumnsRenamed(CSV_COLUMNS).select(*BAR_COLUMNS)

    def _quoted(self, column: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)
