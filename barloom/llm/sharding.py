"""Deterministic shuffling into shards of equal row counts, using only Spark expressions.

Rows are numbered by id, and a keyed Feistel network permutes the row numbers (Black and Rogaway,
"Ciphers with Arbitrary Finite Domains", 2002). A row's shard and slot are derived from its number,
the row count and the seed, so repeating or resuming a shuffle requires no stored state.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.documents import nest_rows, unnest_rows
from barloom.workspace import get_shuffle_partitions

FEISTEL_STEPS = 8
BOUNDARIES_PER_PARTITION = 16


def feistel_permute(index: Column, count: int, seed: int) -> Column:
    """Map ``index`` through a seeded permutation of 0 to ``count - 1``.

    The network's domain size is the smallest perfect square >= ``count``. Out-of-range results are
    re-encrypted (cycle walking), which takes at most as many steps as there are out-of-range values.
    """
    radix = math.isqrt(max(count, 1) - 1) + 1
    base = F.lit(radix).cast("bigint")

    def apply_round(value: Column, round_index: Column) -> Column:
        left = F.call_function("div", value, base)
        right = value % base
        round_hash = F.pmod(
            F.xxhash64(F.lit(seed).cast("bigint"), round_index, right), base
        )
        return right * base + (left + round_hash) % base

    def encrypt(value: Column) -> Column:
        return F.aggregate(F.lit(list(range(FEISTEL_STEPS))), value, apply_round)

    def cycle_walk(value: Column, _: Column) -> Column:
        return F.when(value < count, value).otherwise(encrypt(value))

    permuted = encrypt(index.cast("bigint"))
    max_walk_steps = F.when(permuted < count, 0).otherwise(radix * radix - count)
    return F.aggregate(
        F.array_repeat(F.lit(True), max_walk_steps), permuted, cycle_walk
    )


def _range_index(doc_id: Column, bounds: np.ndarray) -> Column:
    """Count the sorted ``bounds`` that are <= the id using binary search; 0 for a null id."""
    strides = [1 << power for power in range(len(bounds).bit_length(), -1, -1)]
    bounds_array = F.lit(bounds)

    def advance(index: Column, stride: Column) -> Column:
        can_advance = F.try_element_at(bounds_array, index + stride) <= doc_id
        return F.when(can_advance, index + stride).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance)


def _compute_range_bounds(ids: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the boundary ids for range partitioning and the number of rows below each.

    Ids sampled by hash define many small ranges, which are counted and then merged.
    """
    num_partitions = get_shuffle_partitions(ids.sparkSession)
    doc_id = F.col("doc_id")
    stride = count // (BOUNDARIES_PER_PARTITION * num_partitions) + 1
    sampled_ids = (
        ids.filter(F.pmod(F.xxhash64(doc_id), F.lit(stride)) == 0).dropna().distinct()
    )
    bounds = np.sort([row.doc_id for row in sampled_ids.collect()] or [0])
    range_counts = dict(
        ids.groupBy(_range_index(doc_id, bounds).alias("range")).count().collect()
    )
    offsets = np.cumsum([range_counts.get(index, 0) for index in range(len(bounds))])
    selected = np.unique(offsets // (count // num_partitions + 1), return_index=True)[1]
    return bounds[selected], offsets[selected]


def _add_row_numbers(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the nested rows with a zero-based ``number`` column, and the row count.

    Rows are shuffled once, and their numbers do not depend on the range boundaries.
    """
    count = docs.count()
    bounds, offsets = _compute_range_bounds(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id")), count
    )
    rows = nest_rows(docs).withColumn(
        "range", _range_index(F.col("key.doc_id"), bounds)
    )
    range_window = Window.partitionBy("range").orderBy("key.doc_id", "key.text_hash")
    number = (
        F.get(F.lit(np.append(0, offsets)), "range")
        + F.row_number().over(range_window)
        - 1
    )
    return (
        rows.repartitionById(len(bounds) + 1, "range").withColumn("number", number),
        count,
    )


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` and contiguous ``slot``. Shard sizes differ by at most one row.

    The result depends on ids, texts and seed, not on row order or partitioning. Every row gets a
    unique zero-based slot in its shard: null ids are numbered first, and ties on id are broken by
    text hash. Duplicate texts are shuffled like any other rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    rows, count = _add_row_numbers(docs)
    rows = rows.withColumn("place", feistel_permute(F.col("number"), count, seed))
    output_columns = {
        "shard": (F.col("place") % shards).cast("int"),
        "slot": F.call_function("div", F.col("place"), F.lit(shards)),
    }
    return unnest_rows(rows, output_columns)


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write each shard in slot order to ``<path>/shard=<n>``. The path must not already exist."""
    sharded = assign_shards(docs, shards, seed).repartitionById(shards, "shard")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
