"""Market factor: the leading component of daily returns across all symbols."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_leading_eigenvector(vectors: DataFrame) -> np.ndarray:
    """Return the leading unit eigenvector of the vectors' Gramian matrix.

    The days-by-days Gramian is computed in one pass, and its size is independent of symbol count.
    """
    ml_vectors = vectors.select(array_to_vector(F.col("vector")).alias("vector"))
    matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(ml_vectors))
    return np.linalg.eigh(matrix.computeGramianMatrix().toArray()).eigenvectors[:, -1]


def _dot(weights: np.ndarray) -> Column:
    products = F.zip_with(
        "vector", F.lit(np.ascontiguousarray(weights)), lambda a, b: a * b
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def compute_factor_loadings(vectors: DataFrame) -> DataFrame:
    """Compute each materialized return vector's factor loading, signed so the sum is positive."""
    if vectors.isEmpty():
        return vectors.select("symbol", "day_count", F.lit(0.0).alias("loading"))
    loading = _dot(compute_leading_eigenvector(vectors))
    sign = 1 if vectors.agg(F.sum(loading)).first()[0] >= 0 else -1
    return vectors.select("symbol", "day_count", (loading * sign).alias("loading"))
