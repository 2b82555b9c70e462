"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import math
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"
ROWS_PER_TASK_CONF_KEY = "spark.barloom.rowsPerTask"

DEFAULT_ROWS_PER_TASK = 400_000
# Below this row count, a separate task is not worth the overhead.
MIN_ROWS_PER_TASK = 5_000


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the shared scratch directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SCRATCH_DIR_CONF_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barloom-"))
    return sc.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses the available cores and respects the rows-per-task limit.

    Adaptive query execution sizes tasks by compressed bytes, so one task can get millions of bars.
    """
    min_partitions = math.ceil(
        row_count
        / int(spark.conf.get(ROWS_PER_TASK_CONF_KEY, None) or DEFAULT_ROWS_PER_TASK)
    )
    return max(
        min_partitions,
        min(spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK),
        1,
    )


def generate_unique_suffix() -> str:
    """Generate a short random suffix to avoid name collisions between runs."""
    return uuid.uuid4().hex[:12]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/barloom/{prefix}-{generate_unique_suffix()}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in shared scratch storage and read it back.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the planner
    accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
