"""Input table readers. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from barloom.schema import TABLE_SCHEMAS

FILES_PER_BATCH_SETTING = "spark.barloom.stream.filesPerBatch"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def build_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Build a file stream reader that processes a backlog in batches of the configured size."""
    # By default, Spark skips files over a week older than the newest and can miss restored files.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch := spark.conf.get(FILES_PER_BATCH_SETTING, None):
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, oldest file first."""
    reader = build_stream_reader(spark, TABLE_SCHEMAS[name])
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
