"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) as a Spark table.

The symbols are UTF-8 bytes, so the model supports any script and needs no vocabulary. An n-gram is
encoded as a bigint: a leading 1 followed by its bytes. This avoids collisions and lets bit shifts
and masks extract contexts and suffixes. A context has at most 256 continuations, so training has no
hot keys.

The model has one weight per n-gram, such that a text's log-likelihood is the sum of the weights of
all its n-grams of all lengths. Scoring is then one join, and no machine ever holds the whole model.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.texts import (
    PORTION_BYTES,
    limit_arrow_batch_size,
    map_text,
    batch_by_size,
    to_utf8_bytes,
)
from barloom.workspace import materialize

MAX_ORDER = 7
BLOCK_BYTES = 24 << 20

# Two bytes that UTF-8 never uses mark a text's start and end. Any byte but START can be predicted.
START, END = b"\xfe", b"\xff"
ALPHABET_SIZE = 255

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_NGRAM_BATCH_SIZE = 2 << 20


def _ngram_suffix(ngram: Column, length: int) -> Column:
    marker = F.lit(1 << 8 * length).cast("bigint")
    return ngram % marker + marker


def _iter_ngram_chunks(
    texts: Iterable[bytes], order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row index, n-grams) chunks, with one n-gram ending at each predicted symbol."""
    marker = 1 << 8 * order
    for row_idx, text in enumerate(texts):
        padded = START * MAX_ORDER + text + END
        windows = np.ndarray(len(text) + 1, ">i8", padded, strides=1)
        for start in range(0, len(windows), PORTION_BYTES):
            yield row_idx, windows[start : start + PORTION_BYTES] & marker - 1 | marker


def _iter_ngram_batches(
    texts: Iterable[bytes], order: int
) -> Iterator[tuple[list, list, np.ndarray]]:
    """Group chunks into bounded batches of (row indices, chunk lengths, n-grams)."""
    for chunks in batch_by_size(
        _iter_ngram_chunks(texts, order), lambda chunk: len(chunk[1]), _NGRAM_BATCH_SIZE
    ):
        row_idx, ngrams = zip(*chunks)
        yield list(row_idx), list(map(len, ngrams)), np.concatenate(ngrams)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    texts = (text.as_py() for batch in batches for text in batch["text"])
    for _, _, ngrams in _iter_ngram_batches(texts, order):
        yield pa.record_batch(pc.value_counts(ngrams).flatten(), ["gram", "count"])


def discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from how many n-grams have counts 1 to 4."""
    freqs = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(freqs[1:]):
        return FALLBACK_DISCOUNTS
    base_discount = freqs[1] / (freqs[1] + 2 * freqs[2])
    estimates = tuple(
        k - (k + 1) * base_discount * freqs[k + 1] / freqs[k] for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _adjusted_counts(texts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts for lower orders.

    An n-gram's continuation count is the number of distinct symbols that precede it.
    """
    batch_counts = texts.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        partial(_count_ngrams, order=order), "gram long, count long"
    )
    levels = {
        order: materialize(
            batch_counts.groupBy("gram").agg(F.sum("count").alias("count"))
        )
    }
    for length in range(order - 1, 0, -1):
        suffix = _ngram_suffix(F.col("gram"), length).alias("gram")
        levels[length] = levels[length + 1].groupBy(suffix).count()
    tagged = (
        ngrams.withColumn("length", F.lit(length)) for length, ngrams in levels.items()
    )
    return materialize(reduce(DataFrame.union, tagged))


def _apply_discounts(counts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's discounted probability (``share``) and its context's ``backoff``."""
    freqs = (
        counts.filter(F.col("count") <= 4)
        .groupBy("length", "count")
        .agg(F.count("*"))
        .collect()
    )
    discount_table = [
        list(discounts({count: freq for n, count, freq in freqs if n == length}))
        for length in range(order + 1)
    ]
    discount = F.lit(discount_table)[F.col("length")][
        F.least("count", F.lit(3)).cast("int") - 1
    ]
    context_window = Window.partitionBy("context")
    total = F.sum("count").over(context_window)
    return counts.withColumn("context", F.shiftright("gram", 8)).select(
        "length",
        "gram",
        "context",
        ((F.col("count") - discount) / total).alias("share"),
        (F.sum(discount).over(context_window) / total).alias("backoff"),
        (F.col("gram") == F.min("gram").over(context_window)).alias("is_first"),
    )


def _decompress_texts(block: pa.Table) -> Iterator[bytes]:
    decompress = zstandard.ZstdDecompressor().decompress
    return (decompress(text.as_py()) for text in block["text"])


def _required_ngrams(block: pa.Table, order: int) -> pa.Table:
    longest = np.empty(0, np.int64)
    for _, _, ngrams in _iter_ngram_batches(_decompress_texts(block), order):
        longest = pc.unique(pa.chunked_array([longest, ngrams])).to_numpy()
    longest = np.append(longest, _start_context(order))
    ngrams = np.concatenate(
        [np.sort(pc.unique(level)) for level in _iter_suffixes(longest, order)]
    )
    return pa.table(
        {"block": pa.repeat(block["block"][0], len(ngrams)), "gram": ngrams}
    )


def _start_context(order: int) -> int:
    """Return the padding n-gram before a text's first symbol. It is used only as a context."""
    return int.from_bytes(b"\x01" + START * order, "big")


def _iter_suffixes(
    ngrams: np.ndarray, order: int, shortest: int = 0
) -> Iterator[np.ndarray]:
    return (ngrams & (1 << 8 * n) - 1 | 1 << 8 * n for n in range(shortest, order + 1))


def _score_block(block: pa.Table, model: pa.Table, order: int) -> pa.Table:
    model = model.sort_by("gram")
    model_ngrams = model["gram"].to_numpy()
    weights = model["weight"].to_numpy().astype(np.float64)

    def sum_weights(ngrams: np.ndarray, shortest: int = 0) -> np.ndarray:
        total = np.zeros(len(ngrams))
        for suffixes in _iter_suffixes(ngrams, order, shortest):
            indices = np.searchsorted(model_ngrams, suffixes).clip(
                max=len(model_ngrams) - 1
            )
            total += np.where(model_ngrams[indices] == suffixes, weights[indices], 0)
        return total

    log_likelihoods = np.repeat(
        sum_weights(np.array([_start_context(order)]), shortest=1), block.num_rows
    )
    symbol_counts = np.zeros(block.num_rows, np.int64)
    for row_idx, sizes, ngrams in _iter_ngram_batches(_decompress_texts(block), order):
        encoded = pc.dictionary_encode(ngrams)
        terms = sum_weights(encoded.dictionary.to_numpy())[encoded.indices.to_numpy()]
        np.add.at(
            log_likelihoods, row_idx, np.add.reduceat(terms, np.cumsum(sizes) - sizes)
        )
        np.add.at(symbol_counts, row_idx, sizes)
    scores = {"n_symbols": symbol_counts, "log_likelihood": log_likelihoods}
    return pa.table({"row": block["row"], **scores})


@dataclass(frozen=True)
class KneserNeyModel:
    """A byte-level Kneser-Ney language model.

    ``weights`` is a materialized ``(gram, weight)`` table; save it to reuse the model for scoring.
    """

    weights: DataFrame
    order: int

    @classmethod
    def train(cls, texts: DataFrame, order: int = 5) -> KneserNeyModel:
        """Train the model on the ``text`` column. Empty input gives a uniform distribution.

        An n-gram's weight is the log ratio of its probability to its backoff estimate, plus the
        log of its backoff weight as a context. The empty n-gram holds the uniform base.
        """
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
        limit_arrow_batch_size(texts.sparkSession)
        ngrams = materialize(_apply_discounts(_adjusted_counts(texts, order), order))
        empty_ngram = texts.sparkSession.range(1, 2, numPartitions=1).toDF("gram")
        lower_order = empty_ngram.withColumn("probability", F.lit(1 / ALPHABET_SIZE))
        terms = [
            lower_order.select("gram", F.log("probability").alias("weight")),
            ngrams.filter("is_first").select("context", F.log("backoff")),
        ]
        for length in range(1, order + 1):
            level = ngrams.filter(F.col("length") == length)
            level = level.withColumn("ending", _ngram_suffix(F.col("gram"), length - 1))
            level = level.join(lower_order.toDF("ending", "lower"), "ending")
            backoff_prob = F.col("backoff") * F.col("lower")
            terms.append(level.select("gram", F.log1p(F.col("share") / backoff_prob)))
            lower_order = level.select("gram", F.col("share") + backoff_prob)
        weights = reduce(DataFrame.union, terms).groupBy("gram")
        return cls(
            materialize(weights.agg(F.sum("weight").cast("float").alias("weight"))),
            order,
        )

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return ``row`` (non-text columns), ``n_symbols`` and ``log_likelihood`` for each row.

        Texts are compressed and hash-partitioned into blocks of about ``block_bytes``. N-grams are
        deduplicated per block before the lookup, so the join has no hot keys and shuffles far
        fewer rows than the corpus has symbols. The end-of-text marker counts as a symbol.
        """
        total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(math.ceil(total_bytes / block_bytes), 2 * parallelism)
        passthrough = docs.drop("text")
        row = F.struct(*[passthrough[i] for i in range(len(passthrough.columns))])
        partitioned = docs.select(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
            .cast("int")
            .alias("block"),
            row.alias("row"),
            map_text(partial(zstandard.compress, level=1), "text", "binary").alias(
                "text"
            ),
        ).repartitionById(num_blocks, "block")

        order = self.order
        block_ngrams = partitioned.groupBy("block").applyInArrow(
            lambda block: _required_ngrams(block, order), "block int, gram long"
        )
        block_weights = block_ngrams.join(self.weights, "gram").repartitionById(
            num_blocks, "block"
        )
        schema = (
            partitioned.select("row")
            .schema.add("n_symbols", "long")
            .add("log_likelihood", "double")
        )
        cogrouped = partitioned.groupBy("block").cogroup(block_weights.groupBy("block"))
        return cogrouped.applyInArrow(partial(_score_block, order=order), schema)
