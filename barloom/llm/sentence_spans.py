"""Substring deduplication using sliding spans of sentences.

Every span of a few consecutive sentences is hashed. The first occurrence of a span in the corpus
is kept, and the sentences of later occurrences are removed (based on Raffel et al., 2020).
"""

from __future__ import annotations

import re
import struct
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from barloom.llm.documents import KEY_TYPE, nest_rows, document_key, unnest_rows
from barloom.llm.texts import limit_arrow_batch_size, batch_by_size, to_utf8_bytes
from barloom.workspace import materialize

# A sentence ends at ".", "!" or "?" followed by whitespace, a CJK terminator, or a newline.
# One regex branch per terminator lets the search skip straight to the next candidate.
_TERMINATOR_PATTERNS = [re.escape(char) + r"""["')\]]*\s+""" for char in ".!?"]
_SENTENCE_END = re.compile(
    "|".join([*_TERMINATOR_PATTERNS, *(rf"{char}\s*" for char in "\n。！？")]).encode()
)
_WORD = re.compile(rb"\S+")

# Transcripts and keyword lists lack punctuation. Sentences longer than RUN_ON_WORDS words are split
# into clauses of at most CLAUSE_WORDS words, which are then treated as sentences.
RUN_ON_WORDS, CLAUSE_WORDS = 40, 9

# Size of the text chunks that are deduplicated locally before the shuffle.
LOCAL_DEDUP_BYTES = 16 << 20

# Use 96 bits of the digest; 64 bits would produce collisions at a trillion spans.
_HASH_COLUMNS = ("hash", "second_hash")
_SPANS_SCHEMA = (
    f"key {KEY_TYPE}, hash long, second_hash int, start int, count int, again boolean"
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def _split_at(text: bytes, offsets: Iterable[int]) -> list[bytes]:
    return [
        text[start:end]
        for start, end in pairwise([0, *offsets, len(text)])
        if start < end
    ]


def _split_clauses(sentence: bytes) -> list[bytes]:
    """Split a run-on sentence before the minimum-hash word of each ``CLAUSE_WORDS``-word window.

    This is winnowing (Schleimer et al., 2003): split points depend only on nearby words, so copies
    of an unpunctuated passage split the same way in any context. Other sentences are not split.
    """
    if (
        len(sentence) <= 2 * RUN_ON_WORDS
        or len(words := sentence.lower().split()) <= RUN_ON_WORDS
    ):
        return [sentence]
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32)
    windows = sliding_window_view(hashes, CLAUSE_WORDS)
    min_indices = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    starts = np.fromiter((word.start() for word in _WORD.finditer(sentence)), np.int64)
    return _split_at(sentence, starts[min_indices[min_indices > 0]].tolist())


def split_sentences(text: bytes) -> list[bytes]:
    """Split text into sentences losslessly, keeping each sentence's trailing whitespace."""
    sentences = _split_at(text, (match.end() for match in _SENTENCE_END.finditer(text)))
    return list(chain.from_iterable(map(_split_clauses, sentences)))


@dataclass(frozen=True)
class SpanRule:
    """Minimum length a span of sentences must have to be compared.

    A span needs ``sentences`` sentences and ``min_words`` words, because short sentences can repeat
    by chance. A span with ``enough_words`` words may have fewer sentences, because a passage of
    long sentences may contain few complete ones.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 24

    def spans(self, word_counts: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest valid spans starting and ending at each sentence, given word counts.

        Including both ensures that the spans in a repeated passage cover all of its complete
        sentences. The result is start indices and exclusive end indices, both ascending.
        """
        offsets = np.array([0, *accumulate(word_counts)])
        indices = np.arange(len(offsets))
        min_ends = offsets.searchsorted(offsets + self.min_words)
        max_ends = offsets.searchsorted(offsets + self.enough_words)
        ends = np.maximum(min_ends, np.minimum(indices + self.sentences, max_ends))
        # Also pair each start with the ends that precede the next start's earliest valid end.
        counts = np.maximum(ends[1:] - ends[:-1], 1) * (ends[:-1] < len(offsets))
        starts = indices[:-1].repeat(counts)
        return starts, ends[starts] + np.arange(len(starts)) - starts.searchsorted(
            starts
        )

    def hashed_spans(self, text: bytes) -> np.ndarray:
        """Return one row per span: both halves of its normalized text's digest, start and end."""
        sentences = [
            b" ".join([*part.split(), b""]) for part in split_sentences(text.lower())
        ]
        starts, ends = self.spans([sentence.count(b" ") for sentence in sentences])
        normalized = b"".join(sentences)
        offsets = np.array([0, *accumulate(map(len, sentences))])
        ranges = zip(offsets[starts].tolist(), offsets[ends].tolist())
        digests = b"".join(
            [xxhash.xxh3_128_digest(normalized[start:end]) for start, end in ranges]
        )
        return np.column_stack(
            [np.frombuffer(digests, "<i8").reshape(-1, 2), starts, ends]
        )


def _flag_repeats(hashes: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Flag spans (sorted by id and position) already seen in the same row or under a smaller id."""
    order = np.lexsort(hashes.T)
    hashes = hashes[order]
    rows = rows[order]
    ids = ids[order]
    is_first = np.append(True, (hashes[1:] != hashes[:-1]).any(axis=1))
    first_ids = ids[is_first][is_first.cumsum() - 1]
    is_dup = np.empty(len(order), bool)
    is_dup[order] = (ids != first_ids) | ~is_first & (rows == np.roll(rows, 1))
    return is_dup


def _deduplicate_spans_locally(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of texts sorted by id, merging consecutive known duplicates into one span."""
    for chunk in batch_by_size(batches, lambda batch: batch.nbytes, LOCAL_DEDUP_BYTES):
        keys = pa.concat_arrays([batch["key"] for batch in chunk])
        hashed = [
            rule.hashed_spans(text.as_py()) for batch in chunk for text in batch["text"]
        ]
        if not any(map(len, hashed)):
            continue
        spans = np.concatenate(hashed)
        rows = np.arange(len(hashed)).repeat(list(map(len, hashed)))
        ids = (
            keys.field("doc_id")
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        is_dup = _flag_repeats(spans[:, :2], rows, ids[rows])
        run_starts = np.flatnonzero(
            ~(is_dup & np.roll(is_dup, 1)) | (np.diff(rows, prepend=-1) > 0)
        )
        first_hash, second_hash, starts, _ = spans[run_starts].T
        counts = np.maximum.reduceat(spans[:, 3], run_starts) - starts
        int_cols = {"second_hash": second_hash, "start": starts, "count": counts}
        int_cols = {name: values.astype(np.int32) for name, values in int_cols.items()}
        yield pa.record_batch(
            {
                "key": keys.take(rows[run_starts]),
                "hash": first_hash,
                **int_cols,
                "again": is_dup[run_starts],
            }
        )


def _remove_spans(text: bytes, spans: list[dict]) -> dict:
    dup_indices = {
        span["start"] + offset for span in spans for offset in range(span["count"])
    }
    retained, removed_ranges, start = [], [], 0
    for is_dup, run in groupby(
        enumerate(split_sentences(text)), lambda x: x[0] in dup_indices
    ):
        passage = b"".join(sentence for _, sentence in run).decode()
        drop_chars = len(passage) if is_dup else 0
        # Preserve the newline when only the end of a line is removed.
        if (
            is_dup
            and passage.endswith("\n")
            and retained
            and not retained[-1].endswith("\n")
        ):
            drop_chars -= 1
        if is_dup:
            removed_ranges.append((start, start + drop_chars))
        retained.append(passage[drop_chars:])
        start += len(passage)
    return {
        "text": "".join(retained),
        "n_removed": len(dup_indices),
        "removed": removed_ranges,
    }


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = [
        _remove_spans(text.as_py(), dups.as_py() or [])
        for text, dups in zip(texts, spans)
    ]
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _find_repeated_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return spans that also occur earlier in the same document or in one with a smaller id.

    Within each chunk, only a span's occurrence with the smallest id is partitioned by hash alone,
    so even a passage in a third of the corpus does not become a hot key. The other occurrences are
    salted by document key. Sorting keeps the chunks deterministic across task retries.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(document_key(), to_utf8_bytes("text").alias("text"))
    texts = texts.sortWithinPartitions(F.asc_nulls_last("key.doc_id"), "key.text_hash")
    spans = texts.mapInArrow(
        partial(_deduplicate_spans_locally, rule=rule), _SPANS_SCHEMA
    )
    hash_window = Window.partitionBy(
        *_HASH_COLUMNS, F.when(F.col("again"), F.hash("key"))
    )
    spans = spans.withColumn("owner", F.min("key.doc_id").over(hash_window))
    return spans.where(F.col("again") | ~F.col("owner").eqNullSafe(F.col("key.doc_id")))


def drop_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove from ``text`` every sentence covered by a duplicate of an earlier span.

    Spans are ordered by id (nulls last), then position, and compared with A-Z lowercased and
    whitespace collapsed. Adds ``n_removed`` (the number of sentences removed) and ``removed`` (their
    half-open character ranges in the original text) to every row.

    Texts too short for a span, including null and empty ones, are unchanged. Later copies of longer
    texts become empty. Rows with equal ids, including null, are not deduplicated against each other.
    """
    duplicate_spans = (
        _find_repeated_spans(docs, rule)
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "count")).alias("spans"))
    )
    has_duplicates = F.col("spans").isNotNull()
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, from_arrow_type(_REMOVAL_RESULT_TYPE)
    )
    rows = nest_rows(docs).join(materialize(duplicate_spans), "key", "left")
    deduped = remove_spans_udf(
        to_utf8_bytes(F.when(has_duplicates, F.col("row.text"))), "spans"
    )
    # Wrap the UDF in a generator so a downstream filter cannot make Spark evaluate it twice.
    rows = rows.withColumn("cut", F.explode(F.array(deduped)))
    output_columns = {
        "text": F.when(has_duplicates, F.col("cut.text")).otherwise(F.col("row.text")),
        "n_removed": F.col("cut.n_removed"),
        "removed": F.col("cut.removed"),
    }
    return unnest_rows(rows, output_columns)
