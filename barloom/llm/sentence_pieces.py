"""SentencePiece encoding using a max-plus scan to parallelise large documents across tasks.

Documents are split into chunks at fixed offsets, even mid-word. Each chunk yields a small transfer
matrix, a document's matrices are combined to resolve the state at every boundary, and each chunk is
then backtraced independently. The ids are identical to those from encoding the whole text at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from barloom.llm.documents import KEY_TYPE, document_key
from barloom.llm.piece_lattice import Chunk, PieceModel, find_best_states, load_model
from barloom.llm.shared import SelfContainedBroadcast
from barloom.llm.texts import limit_arrow_batch_size, batch_by_size, to_utf8_bytes
from barloom.llm.tokens import ID_BYTES
from barloom.workspace import get_shuffle_partitions

CHUNK_CHARS = 16_384

_CHUNK_KEY_SCHEMA = f"key {KEY_TYPE}, chunk long"
_WINDOW_COLUMNS = ("window", "start", "stop")


def _unpack_id_lists(packed_ids: Iterable[bytes]) -> Iterator[pa.Array]:
    for rows in batch_by_size(packed_ids):
        offsets = np.cumsum([0, *map(len, rows)]) // ID_BYTES
        yield pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(rows), "<i4"))


def _split_into_chunks(
    texts: DataFrame, model: SelfContainedBroadcast[PieceModel], size: int
) -> DataFrame:
    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap = model.value.longest
        normalize = model.value.processor.normalize
        for batch in batches:
            for row, value in enumerate(batch["text"]):
                text = normalize(value.as_py().decode())
                offsets = np.arange(0, len(text) or 1, size)
                starts = np.minimum(offsets, overlap)
                chunks = {
                    "key": pa.repeat(batch["key"][row], len(offsets)),
                    "chunk": np.arange(len(offsets)),
                    "window": [
                        text[max(0, i - overlap) : i + size + overlap] for i in offsets
                    ],
                    "start": starts,
                    "stop": starts + np.minimum(size, len(text) - offsets),
                }
                yield pa.record_batch(chunks)

    return texts.mapInArrow(
        split_texts, f"{_CHUNK_KEY_SCHEMA}, window string, start long, stop long"
    )


def _boundary_states(
    chunks: DataFrame, model: SelfContainedBroadcast[PieceModel]
) -> DataFrame:
    """Compute each chunk's ``entry`` and ``exit`` state, shuffling only matrices and no text."""

    @F.arrow_udf("array<array<double>>")
    def compute_matrices(windows: pa.Array) -> pa.Array:
        # Long repetitions have no cuts, so their chunks are expensive. They also recur, so cache.
        get_matrix = cache(
            lambda **window: Chunk(model.value, **window).transfer_matrix().tolist()
        )
        matrices = [get_matrix(**window.as_py()) for window in windows]
        return pa.array(matrices, pa.list_(pa.list_(pa.float64())))

    def resolve_states(document: pa.Table) -> pa.Table:
        # Duplicate input rows produce duplicate chunks, so deduplicate by chunk index.
        _, first_indices, copies = np.unique(
            document["chunk"], return_index=True, return_counts=True
        )
        document = document.take(first_indices)
        states = find_best_states(
            [np.array(matrix.as_py()) for matrix in document["matrix"]]
        )
        columns = {"entry": states[:-1], "exit": states[1:], "copies": copies}
        return pa.table({"key": document["key"], "chunk": document["chunk"], **columns})

    matrices = chunks.select(
        "key", "chunk", compute_matrices(F.struct(*_WINDOW_COLUMNS)).alias("matrix")
    )
    schema = f"{_CHUNK_KEY_SCHEMA}, entry long, exit long, copies long"
    return matrices.groupBy("key").applyInArrow(resolve_states, schema)


def _encode_in_chunks(
    texts: DataFrame, model: SelfContainedBroadcast[PieceModel], size: int
) -> DataFrame:
    @F.arrow_udf("binary")
    def backtrace(windows: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        batch_chunks = (Chunk(model.value, **window.as_py()) for window in windows)
        ids = map(Chunk.backtrace, batch_chunks, entries.to_pylist(), exits.to_pylist())
        return pa.array(ids, pa.binary())

    @F.arrow_udf("array<int>")
    def concat_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _unpack_id_lists(b"".join(parts.as_py()) for parts in batch)

    partition_count = get_shuffle_partitions(texts.sparkSession)
    chunks = _split_into_chunks(texts, model, size).repartition(
        partition_count, "key", "chunk"
    )
    # An inner join would add a filter to one branch of the plan and shuffle the chunks twice.
    with_states = chunks.join(_boundary_states(chunks, model), ["key", "chunk"], "left")
    encoded = with_states.withColumn(
        "ids", backtrace(F.struct(*_WINDOW_COLUMNS), "entry", "exit")
    )
    documents = encoded.groupBy("key", "copies").agg(
        F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("parts")
    )
    deduplicated_parts = F.filter(
        "parts.ids", lambda _, index: index % F.col("copies") == 0
    )
    keys = F.explode(F.array_repeat("key", F.col("copies").cast("int"))).alias("key")
    return documents.select(keys, concat_ids(deduplicated_parts).alias("ids"))


def _encode_single_chunk_texts(
    texts: DataFrame, model: SelfContainedBroadcast[PieceModel]
) -> DataFrame:
    """Encode single-chunk texts without a shuffle, since each end has only one possible state."""

    @F.arrow_udf("array<int>")
    def backtrace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            windows = (
                model.value.processor.normalize(text.as_py().decode()) for text in batch
            )
            chunks = (Chunk(model.value, window, 0, len(window)) for window in windows)
            yield from _unpack_id_lists(chunk.backtrace(0, 0) for chunk in chunks)

    return texts.select("key", backtrace("text").alias("ids"))


def encode_documents(
    docs: DataFrame, model_path: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return ``(doc_id, text_hash, ids)`` for every row, including duplicates and null doc ids.

    ``text_hash`` is Spark's ``xxhash64`` of the text, for round-trip validation. A null or empty
    text produces no token ids. ``chunk_chars`` affects performance but never the result.
    """
    if chunk_chars < 1:
        raise ValueError("A chunk must hold at least one character.")
    limit_arrow_batch_size(docs.sparkSession)
    model = SelfContainedBroadcast(docs.sparkSession, load_model(model_path))
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text")).select(
        document_key(), "text"
    )
    is_large = F.octet_length("text") > chunk_chars
    encoded_large_docs = _encode_in_chunks(texts.filter(is_large), model, chunk_chars)
    return (
        _encode_single_chunk_texts(texts.filter(~is_large), model)
        .union(encoded_large_docs)
        .select("key.*", "ids")
    )


def decoded_text(ids: Column | str, model_path: str) -> Column:
    """Decode a list of token ids to normalised text, returning null for a null list.

    The whitespace marker U+2581 decodes to a space, and invalid UTF-8 byte sequences to U+FFFD.
    """
    model_bytes = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_ids = SentencePieceProcessor(model_proto=model_bytes).decode
        for batch in batches:
            texts = (
                (
                    decode_ids(np.asarray(row.values).tolist()) or ""
                    if row.is_valid
                    else None
                )
                for row in batch
            )
            for text_batch in batch_by_size(texts, lambda text: len(text or "")):
                yield pa.array(text_batch, pa.string())

    return decode(ids)
