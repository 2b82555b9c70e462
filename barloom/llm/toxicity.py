"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Each n-gram's frequency in a text is multiplied by its log-count ratio, so that regularization
favors discriminative n-grams (Wang and Manning, "Baselines and Bigrams", 2012). Character n-grams
capture inflected and concatenated insults in any language.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.llm.documents import labelled_texts
from barloom.llm.shared import SelfContainedBroadcast
from barloom.llm.texts import (
    PORTION_BYTES,
    limit_arrow_batch_size,
    map_text,
    batch_by_size,
    to_utf8_bytes,
)
from barloom.workspace import materialize

GRAM_LENGTHS = (4, 5, 6)
BUCKET_BITS = 22
# G-test critical value at p = 0.001. N-grams below it are treated as noise.
MIN_EVIDENCE = 10.83
# A long text is scored by its most toxic passage. Passages are twice the mean training text length,
# clamped to these limits, so an insult is not diluted by more text than the model saw in training.
MIN_PASSAGE_CHARS, MAX_PASSAGE_CHARS = 256, 8_192
# Frequencies are normalized to a text of this many n-grams. Padding damps very short texts.
TYPICAL_GRAMS, PADDING_GRAMS = 6_000, 1_500
TOXIC_FROM = 0.7

# 2^32 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_MULTIPLIER = np.uint32(0x9E3779B1)


def _iter_passage_buckets(text: bytes, passage_chars: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hash buckets for each passage of the lowercased text."""
    padded = f" {text.decode().lower()} "
    max_length = max(GRAM_LENGTHS)
    for start in range(0, len(padded), passage_chars):
        passage = padded[start : start + passage_chars + max_length - 1]
        code_points = np.frombuffer(passage.encode("utf-32-le"), "<u4")
        hashes = code_points * _MULTIPLIER
        ngram_hashes = []
        for length in range(2, max_length + 1):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + code_points[length - 1 :]
            ) * _MULTIPLIER
            if length in GRAM_LENGTHS:
                ngram_hashes.append(hashes[:passage_chars])
        yield np.concatenate(ngram_hashes) >> 32 - BUCKET_BITS


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def ngram_buckets(text: bytes) -> np.ndarray:
    """Return the distinct hash buckets of a text's n-grams in ascending order."""
    buckets = np.empty(0, np.uint32)
    for chunk in _iter_passage_buckets(text, PORTION_BYTES):
        buckets = _distinct(np.concatenate([buckets, chunk]))
    return buckets


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_numpy()):
            counts[label][ngram_buckets(text.as_py())] += 1
    seen = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {"bucket": seen, "clean": counts[0][seen], "toxic": counts[1][seen]}
    )


def _deduplicate_texts(labelled: DataFrame) -> DataFrame:
    """Deduplicate texts to avoid overcounting. A text is toxic if at least half its copies are."""
    is_toxic = 2 * F.count_if(F.col("label") == 1) >= F.count("*")
    return labelled.groupBy(to_utf8_bytes("text").alias("text")).agg(
        is_toxic.cast("int").alias("label")
    )


def _log_count_ratios(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the statistically significant buckets and their toxic-to-clean log-count ratios."""
    sums = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    counts = sample.mapInArrow(_count_buckets, "bucket int, clean int, toxic int")
    counts = materialize(counts.groupBy("bucket").agg(*sums))
    totals = {
        name: total or 1 for name, total in counts.agg(*sums).first().asDict().items()
    }
    shares = {name: total / sum(totals.values()) for name, total in totals.items()}

    def compute_g_term(name: str) -> Column:
        expected = (F.col("clean") + F.col("toxic")) * shares[name]
        return F.coalesce(2 * F.col(name) * F.log(F.col(name) / expected), F.lit(0))

    # Smoothing adds one pseudocount, split between the classes in proportion to their sizes.
    ratio = F.log1p(F.col("toxic") / shares["toxic"]) - F.log1p(
        F.col("clean") / shares["clean"]
    )
    g_statistic = compute_g_term("clean") + compute_g_term("toxic")
    significant = counts.where(g_statistic > MIN_EVIDENCE)
    table = (
        significant.select("bucket", ratio.alias("ratio")).toArrow().sort_by("bucket")
    )
    return table["bucket"].to_numpy(), table["ratio"].to_numpy()


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight for each of the sorted ``buckets``, plus a bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float
    passage_chars: int = MAX_PASSAGE_CHARS

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 100_000,
        reg_param: float = 0.02,
        max_iter: int = 50,
    ) -> ToxicityModel:
        """Fit on at most ``max_rows`` of the ``(doc_id, label)`` rows; a label of 1 means toxic.

        Texts are deduplicated and class weights are balanced. The model keeps every bucket above
        ``MIN_EVIDENCE``, so only the hash space bounds its size. If no bucket is discriminative,
        for example when a class is missing, every text is scored with the smoothed toxic prior.
        """
        limit_arrow_batch_size(docs.sparkSession)
        sample = materialize(_deduplicate_texts(labelled_texts(docs, labels, max_rows)))
        count_exprs = [F.count_if(F.col("label") == label) for label in (0, 1)]
        *counts, mean_length = sample.agg(*count_exprs, F.avg(F.length("text"))).first()
        if not all(counts) or not (ratios := _log_count_ratios(sample))[0].size:
            return cls(
                np.empty(0, int),
                np.empty(0),
                math.log((counts[1] + 1) / (counts[0] + 1)),
            )

        nb_model = cls(*ratios, bias=0.0)
        class_weight = F.when(F.col("label") == 1, counts[0] / counts[1]).otherwise(1.0)
        examples = materialize(nb_model._as_features(sample)).withColumn(
            "weight", class_weight
        )
        # Standardizing the features would undo the log-count ratio scaling.
        estimator = LogisticRegression(
            regParam=reg_param,
            standardization=False,
            weightCol="weight",
            maxIter=max_iter,
        )
        lr_model = estimator.fit(examples)
        weights = nb_model.weights * lr_model.coefficients.toArray()
        passage_chars = min(
            max(int(2 * mean_length), MIN_PASSAGE_CHARS), MAX_PASSAGE_CHARS
        )
        return cls(nb_model.buckets, weights, lr_model.intercept, passage_chars)

    def score(self, docs: DataFrame, threshold: float = TOXIC_FROM) -> DataFrame:
        """Add a ``score`` from 0 to 1 and ``predicted``, which is 1 when ``score >= threshold``.

        Scoring uses the full text and no other column, and requires no shuffle. Null and empty
        texts are scored from the bias alone.
        """
        model = SelfContainedBroadcast(docs.sparkSession, self)
        logit = map_text(lambda text: model.value.logit(text), "text", "double")
        scored = docs.withColumn("score", 1 / (1 + F.exp(-logit)))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def logit(self, text: bytes) -> float:
        """Return the log-odds that a UTF-8 text is toxic, taking the maximum over its passages."""
        passages = _iter_passage_buckets(text, self.passage_chars)
        return self.bias + max(self._terms([passage])[1].sum() for passage in passages)

    @cached_property
    def _is_known(self) -> np.ndarray:
        return np.bincount(self.buckets, minlength=1 << BUCKET_BITS) > 0

    def _terms(self, chunks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices and weighted sublinear frequencies of known buckets present."""
        sizes, known_buckets = zip(
            *((len(chunk), chunk[self._is_known[chunk]]) for chunk in chunks)
        )
        unique_buckets, counts = np.unique(
            np.concatenate(known_buckets), return_counts=True
        )
        indices = np.searchsorted(
            self.buckets, unique_buckets.astype(self.buckets.dtype)
        )
        scale = math.sqrt(TYPICAL_GRAMS / (sum(sizes) + PADDING_GRAMS))
        return indices, self.weights[indices] * (1 + np.log(counts)) * scale

    def _as_features(self, sample: DataFrame) -> DataFrame:
        """Convert each text to a sparse feature vector."""
        schema = StructType().add("label", "integer").add("features", VectorUDT())
        arrow_schema = to_arrow_schema(schema)

        def build_row(label: int, text: bytes) -> dict:
            indices, values = self._terms(_iter_passage_buckets(text, PORTION_BYTES))
            entries = {"indices": indices.astype(np.int32), "values": values}
            return {
                "label": label,
                "features": {"type": 0, "size": len(self.buckets), **entries},
            }

        def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = zip(
                    batch["label"].to_pylist(), (text.as_py() for text in batch["text"])
                )
                for chunk in batch_by_size(rows, lambda row: len(row[1])):
                    yield pa.RecordBatch.from_pylist(
                        [build_row(*r) for r in chunk], arrow_schema
                    )

        return sample.mapInArrow(vectorize, schema)
