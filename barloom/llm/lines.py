"""Line deduplication: drop menus, footers and licence lines that recur across documents."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.documents import nest_rows, document_key, unnest_rows
from barloom.operators.joins import HotKeys
from barloom.workspace import materialize

# Two hashes give 128 bits; a single 64-bit hash would have collisions at a trillion lines.
_HASH_COLUMNS = ("hash", "second_hash")


def _lines(text: Column | str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = docs.select(document_key(), "text").select(
        "key", F.posexplode(_lines("text")).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(string.whitespace))
    normalized = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return (
        lines.filter(F.length(stripped) >= min_length)
        .select("key", "position", normalized.alias("line"))
        .withColumns(
            dict(zip(_HASH_COLUMNS, (F.xxhash64("line"), F.xxhash64(F.lit(1), "line"))))
        )
        .drop("line")
    )


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove from ``text`` every line found in ``min_documents`` or more documents.

    Lines are split on LF and compared after trimming whitespace and lowercasing A-Z. Lines shorter
    than ``min_length`` characters after trimming are always kept. Adds ``n_lines`` (the original
    line count) and ``n_dropped`` to every row.

    Null or empty text counts as one empty line and is left unchanged. A line repeated within a
    document, or across duplicate rows, counts once. Only hashes and positions are counted and
    joined; the text is shuffled once, to join it with the positions to drop.
    """
    lines = materialize(_hashed_lines(docs, min_length))
    doc_freqs = lines.groupBy(*_HASH_COLUMNS).agg(
        F.count_distinct("key").alias("count")
    )
    common = materialize(doc_freqs.filter(F.col("count") >= min_documents))
    to_drop = HotKeys.among(common, _HASH_COLUMNS).join(
        lines, common, spread_by="key", how="left_semi"
    )
    drop_positions = to_drop.groupBy("key").agg(
        F.collect_set("position").alias("dropped")
    )

    joined = (
        nest_rows(docs)
        .join(drop_positions, "key", "left")
        .withColumn("lines", _lines("row.text"))
    )
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(keep_positions, lambda pos: F.get("lines", pos)), "\n"
    )
    results = {
        "text": F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(
            cleaned_text
        ),
        "n_lines": F.size("lines").cast("bigint"),
        "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint"),
    }
    return unnest_rows(joined, results)
