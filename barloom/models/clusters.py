"""Cluster symbols by their hourly trading volume profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.sinks.table import StoredTable
from barloom.workspace import materialize

HOURS = range(24)
MAX_STARTS = 20


def build_hourly_profiles(bars: DataFrame, min_bars: int = 50) -> DataFrame:
    """Build a ``profile`` of volume share by hour of day for symbols with ``min_bars`` or more bars."""
    hourly = [
        F.sum(F.when(F.col("hour") == hour, F.col("volume")).otherwise(0))
        for hour in HOURS
    ]
    profiles = (
        bars.groupBy("symbol", F.hour("bar_time").alias("hour"))
        .agg(F.count("*").alias("bars"), F.sum("volume").alias("volume"))
        .groupBy("symbol")
        .agg(
            F.sum("bars").alias("bar_count"),
            F.array(*[volume / F.sum("volume") for volume in hourly]).alias("profile"),
        )
    )
    return profiles.filter(F.col("bar_count") >= min_bars)


def _with_cluster(profiles: DataFrame, num_clusters: int) -> DataFrame:
    if (
        profiles.select("profile").distinct().limit(num_clusters + 1).count()
        <= num_clusters
    ):
        return profiles.withColumn("cluster", F.xxhash64("profile"))
    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # An initialization can leave a cluster empty, especially when most profiles are identical.
    for attempt in range(MAX_STARTS):
        kmeans = KMeans(
            k=num_clusters, initSteps=2 + attempt, maxIter=500, tol=1e-4, seed=attempt
        )
        model = kmeans.setPredictionCol("cluster").fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points).drop("features")
    raise RuntimeError(
        f"None of {MAX_STARTS} starts gave {num_clusters} non-empty clusters."
    )


def cluster_profiles(
    profiles: DataFrame, centroids_path: str, num_clusters: int = 5
) -> DataFrame:
    """Return each symbol's cluster and distance to its centroid, and save the centroids.

    Clusters are numbered by their smallest symbol, so numbering is independent of initialization.
    """
    assignments = _with_cluster(materialize(profiles), num_clusters)
    means = assignments.groupBy("cluster").agg(
        F.min("symbol").alias("first_symbol"),
        F.count("*").alias("members"),
        F.array(*[F.avg(F.col("profile")[hour]) for hour in HOURS]).alias("centre"),
    )
    # There is only one row per cluster, so an unpartitioned window is safe.
    numbered = means.withColumn(
        "cluster_no", F.row_number().over(Window.orderBy("first_symbol"))
    )
    centroids = (
        StoredTable(profiles.sparkSession, centroids_path).replace(numbered).read()
    )

    squared_diffs = F.zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "symbol", "bar_count", "cluster_no", distance.alias("distance")
    )
