"""Spark session setup for the CLI. Library functions accept any session."""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Bars compress well, so even a small shuffle partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Listing a year of daily partitions is faster on the driver than in a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Jobs and micro-batches repeat the same plans, so cache their JIT-optimised generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "barloom", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and credentials are left to ``spark-submit``."""
    spark_conf = SparkConf().setAll(
        list({**DEFAULT_SPARK_CONF, **(conf or {})}.items())
    )
    return SparkSession.builder.appName(app_name).config(conf=spark_conf).getOrCreate()
