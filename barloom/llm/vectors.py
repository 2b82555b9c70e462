"""Embedding validation, normalization and conversion from Arrow to NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.workspace import materialize


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return each row's L2 norm. Identical rows give identical results regardless of position."""
    return np.sqrt((matrix * matrix).sum(axis=-1))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / row_norms(matrix)[..., None]


def _is_normalizable(vector: Column) -> Column:
    squared_norm = F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    # A null component makes the sum null, and Spark orders NaN above infinity.
    return (squared_norm > 0) & (squared_norm < float("inf"))


@dataclass(frozen=True)
class Embeddings:
    """Materialized ``(vec_id, embedding)`` rows with ``count`` valid vectors of dimension ``width``.

    A vector is invalid if it is null or zero, has a null or non-finite component, or differs from
    the most common dimension. Rows with a null id are dropped, since no result could refer to them.
    Rows are deduplicated by id, keeping the lexicographically largest valid vector.
    """

    rows: DataFrame
    count: int
    width: int

    @classmethod
    def of(cls, vectors: DataFrame, width: int | None = None) -> Embeddings:
        """Validate and materialize ``vectors``, inferring the dimension unless ``width`` is set."""
        vector = F.col("embedding")
        with_ids = vectors.select(F.col("vec_id").cast("bigint"), vector).dropna(
            subset="vec_id"
        )
        max_vector = F.max(F.when(_is_normalizable(vector), vector)).alias("embedding")
        rows = materialize(with_ids.groupBy("vec_id").agg(max_vector))
        width_counts = (
            rows.groupBy(F.array_size(vector).alias("width")).count().dropna()
        )
        if width is not None:
            width_counts = width_counts.filter(F.col("width") == width)
        width, count = width_counts.orderBy(F.desc("count"), "width").first() or (
            width or 1,
            0,
        )
        valid_vector = F.when(F.array_size(vector) == width, vector)
        return cls(rows.withColumn("embedding", valid_vector), count, width)

    @property
    def usable(self) -> DataFrame:
        """The rows with a valid embedding. Invalid embeddings are null in ``rows``."""
        return self.rows.filter(F.col("embedding").isNotNull())

    def sample(self, size: int, seed: int) -> pa.Table:
        """Sample at most ``size`` valid rows by a seeded hash of the id."""
        id_hash = F.xxhash64(F.lit(seed), "vec_id")
        sampled = self.usable.filter(
            F.pmod(id_hash, F.lit(max(1, self.count // (2 * size)))) == 0
        )
        return sampled.orderBy(id_hash).limit(size).toArrow()
