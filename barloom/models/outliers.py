"""Multivariate outlier detection on each symbol's daily price change, range and volume."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.prices import price_ratio
from barloom.operators.daily import daily_closes
from barloom.workspace import materialize

FEATURES = ("change", "range", "activity")

# A correlation matrix eigenvalue below this threshold indicates collinear features.
_SINGULARITY_TOLERANCE = 1e-12


def build_daily_features(bars: DataFrame) -> DataFrame:
    """Compute the log-scale ``FEATURES`` for each symbol-day with positive volume."""
    daily_stats = daily_closes(
        bars,
        F.min_by("close_price", "bar_time").alias("first_close"),
        F.max("close_price").alias("highest"),
        F.min("close_price").alias("lowest"),
        F.sum("volume").alias("volume"),
    )
    avg_volume = F.avg("volume").over(Window.partitionBy("symbol"))
    return daily_stats.filter(F.col("volume") > 0).select(
        "symbol",
        "trade_date",
        F.log(price_ratio("daily_close", "first_close")).alias("change"),
        F.log(price_ratio("highest", "lowest")).alias("range"),
        F.log(F.col("volume") / avg_volume).alias("activity"),
    )


def _fit_mahalanobis_distance(features: DataFrame) -> Column | None:
    """Return the squared Mahalanobis distance from the feature means, or None if undefined."""
    means, covariance = features.agg(
        F.array(*[F.avg(name) for name in FEATURES]),
        F.array(
            *[
                F.array(*[F.covar_pop(row, name) for name in FEATURES])
                for row in FEATURES
            ]
        ),
    ).first()
    covariance = np.array(covariance, dtype=float)
    stddevs = np.sqrt(np.diag(covariance))
    if not (stddevs > 0).all():
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues[0] < _SINGULARITY_TOLERANCE:
        return None

    centred = [F.col(name) - mean for name, mean in zip(FEATURES, means)]
    whitened = [
        reduce(
            add, [value * weight for value, weight in zip(centred, weights.tolist())]
        )
        for weights in (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
    ]
    return reduce(add, [value * value for value in whitened])


def unusual_days(bars: DataFrame, count: int = 100) -> DataFrame:
    """Return the top ``count`` symbol-days by Mahalanobis distance.

    Returns no rows if the features are constant or collinear.
    """
    features = materialize(build_daily_features(bars))
    distance = _fit_mahalanobis_distance(features)
    if distance is None:
        distance, count = F.lit(0.0), 0
    sort_keys = [F.desc("score"), "symbol", "trade_date"]
    outliers = features.withColumn("score", distance).orderBy(*sort_keys).limit(count)
    rank = F.row_number().over(Window.orderBy(*sort_keys)).alias("place")
    return outliers.select("symbol", "trade_date", rank, "score")
