"""Small synthetic corpora and embeddings for the tests."""

from __future__ import annotations

import random
import string
from collections import Counter
from collections.abc import Hashable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "count",
    "lines",
    "spans",
    "cut",
    "number",
    "block",
    "_lane",
    "a.b",
)


def words(count: int, seed: Hashable) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(count)]


def generate_text(num_sentences: int, seed: Hashable, length: int = 8) -> str:
    return " ".join(
        " ".join(words(length, (seed, n))) + "." for n in range(num_sentences)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    actual = (
        df.select(*[f"`{name}`" for name in CONFLICTING_COLUMNS]).distinct().collect()
    )
    assert list(map(tuple, actual)) == [CONFLICTING_COLUMNS]


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and blank text, duplicates, a reused ID and a text over 1 MB."""
    return [
        (-5, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (None, generate_text(4, "nameless")),
        (None, None),
        (903, generate_text(4, "repeated")),
        (903, generate_text(4, "repeated")),
        (904, generate_text(4, "one")),
        (904, generate_text(4, "other")),
        (905, "ÀÉÎ ẞ İ 日本語の文。もう一つ！ 🙂\u00a0x\u2003y \x00 e\u0301"),
        (2**62, " ".join(words(160_000, "long"))),
    ]


def rows_equal(actual: Iterable, expected: Iterable) -> bool:
    return Counter(map(tuple, actual)) == Counter(map(tuple, expected))


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def make_invalid_vectors(width: int, first_id: int) -> list[tuple]:
    ones = [1.0] * (width - 1)
    vectors = [
        None,
        [],
        [0.0] * width,
        [None, *ones],
        [np.nan, *ones],
        [np.inf, *ones],
        ones,
    ]
    return list(enumerate(vectors * 2, first_id))


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities in double precision, with ``-inf`` on the diagonal."""
    vectors = np.asarray(vectors, np.float64)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.where(
        np.eye(len(unit_vectors), dtype=bool), -np.inf, unit_vectors @ unit_vectors.T
    )
