"""Helpers for joining small decision and label tables back to their documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def document_key() -> Column:
    """Build a non-null join ``key`` from id and text hash, distinguishing texts with the same id."""
    return F.struct("doc_id", F.xxhash64("text")).cast(KEY_TYPE).alias("key")


def nest_rows(docs: DataFrame) -> DataFrame:
    """Return ``(key, row)``, nesting input columns so they cannot collide with internal ones."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def unnest_rows(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing columns of the same name."""
    columns = {name: F.col("row")[name] for name in df.schema["row"].dataType.names}
    columns = {
        name.lower() if name.lower() in results else name: columns[name]
        for name in columns
    }
    return df.select(
        *[column.alias(name) for name, column in {**columns, **results}.items()]
    )


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return ``(text, label)`` for the ``(doc_id, label)`` rows, sampling up to ``max_rows`` ids.

    Sampling is deterministic by id hash. The sample is bounded, so it is broadcast to avoid
    shuffling text. Null ids and labels are ignored. If an id has several labels, the highest is used.
    """
    doc_labels = labels.select("doc_id", "label").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max("label").alias("label"))
    # Downsample first so the sort input is about twice the sample size, regardless of label count.
    stride = max(1, doc_labels.count() // (2 * max_rows))
    downsampled = doc_labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(stride)) == 0)
    sample = downsampled.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    return (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").drop("doc_id")
    )
