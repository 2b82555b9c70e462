"""Process texts in Python in chunks, so memory usage does not grow with batch size."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

PORTION_BYTES = 1 << 20
BATCH_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_WHITE_SPACE = re.compile(rb"\s")

Item = TypeVar("Item")


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to bytes, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit(""))).cast("binary")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session, unless one is already configured.

    By default a batch of texts can reach 64 MB, and the JVM and worker both hold several copies.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def batch_by_size(
    items: Iterable[Item],
    size_of: Callable[[Item], int] = len,
    limit: int = PORTION_BYTES,
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch as soon as its total size reaches ``limit``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def iter_word_chunks(text: bytes, limit: int = PORTION_BYTES) -> Iterator[list[bytes]]:
    """Split on ASCII whitespace and yield the words in order, in chunks of about ``limit`` bytes."""
    start = 0
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + limit)
        end = separator.end() if separator else len(text)
        yield text[start:end].split()
        start = end


def map_text(
    function: Callable[[bytes], Any], text: Column | str, result_type: str
) -> Column:
    """Apply ``function`` to each text's UTF-8 bytes, returning a column of type ``result_type``."""
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in batch_by_size(value.as_py() for value in batch):
                yield pa.array([function(value) for value in texts], arrow_type)

    return map_batches(to_utf8_bytes(text))
