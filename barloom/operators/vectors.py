"""Represent symbols as unit vectors of their daily returns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.series import build_returns_matrix, to_lists
from barloom.operators.daily import daily_returns, collect_return_series
from barloom.workspace import materialize


def build_return_vectors(bars: DataFrame, min_days: int = 20) -> DataFrame:
    """Build materialized ``(symbol, day_count, vector)`` rows of L2-normalized daily returns.

    Symbols with fewer than ``min_days`` returns, or only zero returns, are excluded. Vectors have
    one entry per day on which any included symbol has a return, with missing returns filled with 0.
    """
    series = collect_return_series(daily_returns(bars), min_days)
    series = materialize(series.filter(F.exists("returns", lambda change: change != 0)))
    days = series.select(F.explode("days")).distinct().collect()
    calendar = np.array(sorted(row[0] for row in days))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = build_returns_matrix(batch, missing=0.0, calendar=calendar)
            vectors = to_lists(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
            yield batch.select(["symbol", "day_count"]).append_column("vector", vectors)

    series_with_counts = series.withColumn("day_count", F.size("days").cast("bigint"))
    schema = "symbol string, day_count long, vector array<double>"
    return materialize(series_with_counts.mapInArrow(vectorize, schema))
