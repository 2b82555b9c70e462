"""Pack tokenized documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so bin packing is planned on a histogram of lengths.
The histogram has at most one row per possible length but covers the whole corpus. Spark then
numbers the pieces of each length, and that number determines each piece's slot.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.shared import SelfContainedBroadcast
from barloom.llm.texts import map_text
from barloom.llm.tokens import CACHE_BYTES, ID_BYTES, TextEncoder, pack_ids
from barloom.operators.ordering import with_preceding_total
from barloom.workspace import materialize

SEQUENCE_TOKENS = 2_048

_SEAT_COLUMNS = ("length", "first_number", "repeats", "first_sequence", "offset")


def split_into_token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers) and their checksum ``ids_crc32``.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    encoder = SelfContainedBroadcast(
        docs.sparkSession, TextEncoder(tokenizer_path, cache_bytes)
    )
    stride = capacity * ID_BYTES
    eos_bytes = pack_ids([eos_id])

    def encode_and_split(text: bytes) -> list[bytes]:
        ids = encoder.value.encode(text) + eos_bytes
        return [ids[start : start + stride] for start in range(0, len(ids), stride)]

    pieces = F.posexplode(map_text(encode_and_split, "text", "array<binary>")).alias(
        "piece", "ids"
    )
    return docs.select("doc_id", pieces).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.octet_length("ids") / ID_BYTES).cast("bigint").alias("length"),
        "ids",
        F.crc32("ids").alias("ids_crc32"),
    )


def solve_subset_sum(
    lengths: list[int], counts: Mapping[int, int], max_sum: int
) -> list[int]:
    """Select the available piece lengths with the largest sum not exceeding ``max_sum``.

    ``lengths`` must be ascending. Bit s of ``reachable`` is set if a subset of the pieces tried so
    far sums to s. Long pieces are tried first and an exact fit ends the search, which saves the
    short ones for later gaps.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, max_sum)]):
        for _ in range(min(counts[length], max_sum // length)):
            history.append((length, reachable))
            reachable |= reachable << length & mask
        if reachable >> max_sum:
            break
    remaining = reachable.bit_length() - 1
    selected = []
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> remaining & 1:
            selected.append(length)
            remaining -= length
    return selected[::-1]


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each bin pattern (a list of piece lengths) and the number of bins that use it.

    A bin takes the longest remaining piece plus the subset that best fills the rest. Counts only
    decrease, so a pattern stays optimal while its pieces last, and all its bins are planned at once.
    """
    remaining, lengths = dict(counts), sorted(counts)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = [longest, *solve_subset_sum(lengths, remaining, capacity - longest)]
        remaining[longest] += 1
        pattern_counts = Counter(pattern)
        repeats = min(
            remaining[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, repeats


def _plan_bin_slots(counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Return one row per slot in each bin pattern, mapping a range of piece numbers to bins."""
    slots = []
    assigned_counts = Counter()
    num_bins = 0
    for pattern, repeats in plan_bins(counts, capacity):
        offset = 0
        for length in pattern:
            slots.append((length, assigned_counts[length], repeats, num_bins, offset))
            assigned_counts[length] += repeats
            offset += length
        num_bins += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SEAT_COLUMNS)).T
    return pa.table(dict(zip(_SEAT_COLUMNS, columns)))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Assign each row of ``split_into_token_pieces`` a ``sequence_id`` and contiguous ``offset``.

    Null or empty text yields one piece containing only ``eos_id``. Every row is packed, including
    duplicates and rows with a null id. The result does not depend on row order or partitioning.
    """
    pieces = materialize(
        split_into_token_pieces(docs, tokenizer_path, capacity, eos_id, cache_bytes)
    )
    counts = dict(pieces.groupBy("length").count().collect())
    # Each bin pattern nearly exhausts a length, so capacity, not corpus size, bounds the slot count.
    slots = F.broadcast(
        docs.sparkSession.createDataFrame(_plan_bin_slots(counts, capacity))
    )

    # Number the n pieces of each length in about sqrt(n) buckets of about sqrt(n) pieces each.
    num_buckets = np.sqrt(
        [counts.get(length, 1) for length in range(capacity + 1)]
    ).astype(np.int64)
    piece_key = F.struct("doc_id", "piece", "ids_crc32")
    bucket = F.pmod(
        F.xxhash64(piece_key), F.get(F.lit(num_buckets), F.col("length").cast("int"))
    )
    numbered = with_preceding_total(
        pieces, "number", F.lit(1), ["length"], bucket, piece_key
    )

    bin_idx = F.col("number") - F.col("first_number")
    assigned = numbered.join(slots, "length").filter(
        (bin_idx >= 0) & (bin_idx < F.col("repeats"))
    )
    sequence_id = (F.col("first_sequence") + bin_idx).alias("sequence_id")
    return assigned.select(*pieces.columns, sequence_id, "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
