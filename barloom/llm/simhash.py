"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

For any small set of bit positions, a covering family of masks (Pagh, "Locality-sensitive Hashing
without False Negatives", 2016) has a mask that excludes them all. Fingerprints within the Hamming
radius therefore match under some mask, and only those that match under a mask are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.documents import nest_rows, document_key, unnest_rows
from barloom.llm.forest import union_components
from barloom.llm.texts import map_text, iter_word_chunks
from barloom.operators.components import connected_components
from barloom.operators.joins import HotKeys
from barloom.workspace import materialize

BITS = 64
HASH_SEED = 42
BUCKET_ROWS = 1_024

_BUCKET_KEYS = ("mask", "masked")


def _to_signed(bits: int) -> int:
    return (bits + (1 << BITS - 1)) % (1 << BITS) - (1 << BITS - 1)


def _iter_shingle_chunks(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    words: list[bytes] = []
    word_count = 0
    for chunk in iter_word_chunks(text.lower()):
        words = words[max(0, len(words) - width + 1) :] + chunk
        word_count += len(chunk)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    if 0 < word_count < width:
        yield iter([b" ".join(words)])


def _fingerprint(text: bytes, width: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    shingle_count = 0
    digest = xxhash.xxh64_digest
    for shingles in _iter_shingle_chunks(text, width):
        hashes = b"".join([digest(shingle, HASH_SEED) for shingle in shingles])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        shingle_count += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "big", signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a bigint: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words hashes to zero.
    """
    return map_text(partial(_fingerprint, width=shingle_words), text, "bigint")


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks containing ``base_mask`` such that one excludes any ``radius`` other bits.

    Each other bit is labelled with a non-zero vector of ``radius + 1`` bits. Mask v keeps the bits
    whose label has an odd dot product with v; for any ``radius`` labels, some v makes them all even.
    """
    # Assign unit vectors first, so every mask gains a bit even when only a few labels are used.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(BITS) if not base_mask >> bit & 1]
    labels = {bit: vectors[index % len(vectors)] for index, bit in enumerate(free_bits)}
    masks = (
        sum(1 << b for b in free_bits if (labels[b] & v).bit_count() % 2)
        for v in vectors
    )
    return sorted({_to_signed(base_mask | mask) for mask in masks})


def _postings(hashes: DataFrame, masks: list[int], radius: int) -> DataFrame:
    families = [
        F.lit(value)
        for mask in masks
        for value in (np.int64(mask), np.array(covering_masks(radius, mask), np.int64))
    ]
    exploded = hashes.withColumn(
        "mask", F.explode(F.create_map(*families)[F.col("mask")])
    )
    return exploded.withColumn("masked", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare pairs within buckets, vectorized per batch, and emit fewer edges than members."""
    for batch in batches:
        members = batch["members"].flatten()
        sizes = batch["members"].value_lengths().to_numpy()
        nodes = members.field("node").to_numpy()
        hashes = members.field("fingerprint").to_numpy().view(np.uint64)
        bucket_ends = np.repeat(sizes.cumsum(), sizes)
        rows = roots = np.arange(len(nodes))
        for offset in range(1, sizes.max(initial=0)):
            rows = rows[rows + offset < bucket_ends[rows]]
            matches = rows[
                np.bitwise_count(hashes[rows] ^ hashes[rows + offset]) <= radius
            ]
            roots = union_components(roots, matches, matches + offset)
        has_edge = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[has_edge], "other": nodes[roots][has_edge]}
        )


def _spanning_links(hashes: DataFrame, radius: int, bucket_rows: int) -> DataFrame:
    """Return edges spanning the near-duplicate components of distinct ``(node, fingerprint)`` rows.

    Oversized buckets are split by a new covering family over the bits their mask excludes. This
    loses no pairs and roughly halves those bits, so a few passes bound bucket size despite any skew.
    """
    is_bounded = F.bit_count(F.bitwise_not("mask")) <= max(
        radius, bucket_rows.bit_length() - 1
    )
    is_small = (F.col("count") <= bucket_rows) | is_bounded
    hashes = hashes.withColumn("mask", F.lit(0).cast("bigint"))
    masks = [0]
    buckets = []
    while masks:
        postings = _postings(hashes, masks, radius)
        sizes = materialize(
            postings.groupBy(*_BUCKET_KEYS).count().filter(F.col("count") > 1)
        )
        joined = HotKeys.among(sizes, _BUCKET_KEYS).join(
            postings, sizes, spread_by="fingerprint"
        )
        members = F.collect_list(F.struct("node", "fingerprint")).alias("members")
        buckets.append(
            joined.filter(is_small)
            .groupBy(*_BUCKET_KEYS)
            .agg(members)
            .select("members")
        )
        masks = [
            row.mask
            for row in sizes.filter(~is_small).select("mask").distinct().collect()
        ]
        if masks:
            hashes = materialize(
                joined.filter(~is_small).select("node", "fingerprint", "mask")
            )
    link = partial(_link_buckets, radius=radius)
    return materialize(
        reduce(DataFrame.union, buckets).mapInArrow(link, "node long, other long")
    )


def _components(
    docs: DataFrame, shingle_words: int, radius: int, bucket_rows: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= radius < BITS:
        raise ValueError(
            f"Shingles need a word, and the distance must be from 0 to {BITS - 1}."
        )
    hashes = docs.select(
        document_key(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    hashes = materialize(hashes)
    nodes = hashes.groupBy("fingerprint").agg(
        F.min("key.doc_id").alias("node"), F.count("*").alias("count")
    )
    nodes = materialize(nodes.filter(F.col("node").isNotNull()))
    edges = _spanning_links(nodes.drop("count"), radius, bucket_rows)
    labels = nodes.join(
        connected_components(edges, "node", "other"), "node", "left"
    ).select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return HotKeys.among(nodes, ["fingerprint"]).join(hashes, labels, "key", how="left")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. ``bucket_rows`` affects performance only.

    Texts with no words are linked like any others, and duplicate rows get the same result. An id
    shared by several texts may merge their groups. A row with a null id joins the group of an
    identical fingerprint with a non-null id; if there is none, its ``component_id`` is null.
    """
    components = _components(docs, shingle_words, max_distance, bucket_rows)
    return components.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``near_duplicate_groups``, unchanged.

    Duplicate rows are reduced to one. Rows with a null id that belong to no group are also kept.
    """
    components = _components(docs, shingle_words, max_distance, BUCKET_ROWS)
    dups = components.filter(~F.col("key.doc_id").eqNullSafe(F.col("component_id")))
    return unnest_rows(
        nest_rows(docs).join(dups, "key", "left_anti").dropDuplicates(["key"]), {}
    )
