"""Approximate cosine nearest neighbours using NN-Descent (Dong, Charikar and Li, 2011).

Candidates are compared within *pools* of bounded size. The initial pools are random-projection LSH
buckets. After that, each symbol's neighbours are pooled with its reverse neighbours, since a
neighbour of a neighbour is likely to be close too. Iterations repeat until the graph converges.

Every iteration shuffles a vector to each of its pools, which costs far more than the comparisons.
Vectors are therefore quantized to 16 bits, and larger inputs use larger initial pools instead of
more iterations. The top candidates are reranked on the original vectors, so similarities are exact.

At a fixed degree, recall drops as the number of symbols grows. The converged graph is therefore
checked against brute force on a sample of symbols, and its degree is doubled until it passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.series import to_lists, to_matrix
from barloom.operators.joins import HotKeys
from barloom.operators.ordering import with_sort_position
from barloom.workspace import materialize

HASH_BITS = 32
MAX_DIRECTIONS = 1_024
# Initial pool size is the symbol count divided by this ratio, capped to fit in task memory.
SYMBOLS_PER_MEMBER = 128
MAX_POOL_SIZE = 2_048
# Maximum number of directions a symbol is assigned to per hash table when the pools are large.
MAX_PROBES = 3

_EDGE_SCHEMA = "symbol string, neighbour string, similarity double"
_CODE = np.dtype("<i2")
_MEMBERS_AT_ONCE = 20_000
_VECTORS_AT_ONCE = 2_048
_TIE_TOLERANCE = 1e-9
# Round similarities so equal vectors tie regardless of floating-point summation order.
_DECIMALS = 12


def _quantize_vectors(vectors: DataFrame) -> DataFrame:
    """Quantize each ``vector`` to packed 16-bit integers, preserving its direction."""

    @F.arrow_udf("binary")
    def quantize(column: pa.Array) -> pa.Array:
        matrix = to_matrix(column)
        scaled = (
            matrix / np.abs(matrix).max(axis=1, keepdims=True) * np.iinfo(_CODE).max
        )
        return pa.array(
            [row.tobytes() for row in scaled.round().astype(_CODE)], pa.binary()
        )

    return materialize(vectors.withColumn("vector", quantize("vector")))


def _dequantize_vectors(quantized: pa.Array) -> np.ndarray:
    """Decode a non-empty column of quantized vectors into a matrix of L2-normalized rows."""
    buffer = b"".join(quantized.to_numpy(zero_copy_only=False))
    matrix = np.frombuffer(buffer, _CODE).reshape(len(quantized), -1).astype(float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_lsh_buckets(quantized: DataFrame, tables: int, degree: int) -> DataFrame:
    """Sort symbols by hash table, nearest direction and hash, then split into equal-sized buckets.

    Each bucket has more than ``degree`` distinct symbols, unless the input has too few.
    """
    num_symbols = max(1, quantized.count())
    min_bucket_size = 2 * degree + 2
    bucket_size = max(
        min_bucket_size, min(num_symbols // SYMBOLS_PER_MEMBER, MAX_POOL_SIZE)
    )
    probes = min(math.ceil(bucket_size / min_bucket_size), MAX_PROBES)
    num_buckets = math.ceil(num_symbols * probes / bucket_size)
    # With two directions per bucket, bucket boundaries separate few symbols that share a direction.
    num_directions = min(2 * num_buckets, MAX_DIRECTIONS)

    @F.arrow_udf("array<long>")
    def compute_hashes(column: pa.Array) -> pa.Array:
        matrix = _dequantize_vectors(column)
        rng = np.random.default_rng(degree)
        hashes = []
        for table in range(tables):
            axes = rng.normal(size=(matrix.shape[1], HASH_BITS + num_directions))
            projections = matrix @ (axes / np.linalg.norm(axes, axis=0))
            sign_bits = (projections[:, :HASH_BITS] > 0) @ (1 << np.arange(HASH_BITS))
            nearest = np.argpartition(projections[:, HASH_BITS:], -probes)[:, -probes:]
            hashes.append(
                (table * num_directions + nearest) << HASH_BITS | sign_bits[:, None]
            )
        return to_lists(np.hstack(hashes))

    hashed = quantized.select(
        "symbol", F.explode(compute_hashes("vector")).alias("hash")
    )
    pool_id = F.call_function(
        "div", (F.col("sort_position") - 1) * num_buckets, F.lit(num_symbols * probes)
    )
    numbered = with_sort_position(hashed, ["hash", "symbol"])
    memberships = numbered.groupBy("symbol").agg(F.collect_set(pool_id).alias("pools"))
    return memberships.join(quantized, "symbol").select(
        F.explode("pools").alias("pool"),
        "symbol",
        "vector",
        F.lit(-math.inf).alias("worst"),
    )


def _top_k_edges(edges: DataFrame, end: str, tiebreaker: str, count: int) -> DataFrame:
    window = Window.partitionBy(end).orderBy(F.desc("similarity"), tiebreaker)
    ranked = edges.withColumn("place", F.row_number().over(window))
    return ranked.filter(F.col("place") <= count)


def _neighbour_pools(vectors: DataFrame, graph: DataFrame, degree: int) -> DataFrame:
    """Pool each symbol's neighbours with each chunk of up to ``degree`` reverse neighbours.

    Each member's ``worst`` column holds the similarity that a new candidate must exceed.
    """
    hot_keys = HotKeys.find(
        graph.select(F.col("neighbour").alias("symbol")), ["symbol"]
    )
    # Salt hubs with a high in-degree so that no single task ranks all their reverse neighbours.
    num_salts = F.when(
        F.xxhash64("neighbour").isin(*hot_keys.hashes), hot_keys.lanes
    ).otherwise(1)
    salted = graph.withColumn("lane", F.pmod(F.xxhash64("symbol"), num_salts))
    window = Window.partitionBy("neighbour", "lane").orderBy(
        F.desc("similarity"), "symbol"
    )
    chunk_id = F.floor((F.row_number().over(window) - 1) / degree) * num_salts + F.col(
        "lane"
    )
    reverse_edges = salted.select(
        F.col("neighbour").alias("hub"), chunk_id.alias("turn"), "symbol"
    )
    forward_edges = graph.select("symbol", "neighbour").toDF("hub", "symbol")
    overflow_pools = (
        reverse_edges.select("hub", "turn").filter(F.col("turn") > 0).distinct()
    )
    members = (
        reverse_edges.unionByName(forward_edges.withColumn("turn", F.lit(0)))
        .unionByName(forward_edges.join(overflow_pools, "hub"))
        .select(F.struct("hub", "turn").alias("pool"), "symbol")
        .distinct()
    )
    cutoffs = graph.filter(F.col("place") == degree).select("symbol", "similarity")
    lookup = vectors.join(cutoffs.toDF("symbol", "worst"), "symbol", "left").fillna(
        -math.inf, "worst"
    )
    return hot_keys.join(members, lookup, spread_by="pool")


def _top_k_mask(similarity: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of the ``count`` largest entries per row, breaking ties by lowest index."""
    cutoff = np.partition(similarity, -count)[:, -count, None]
    above = similarity > cutoff
    tied = similarity == cutoff
    if np.count_nonzero(tied) > len(tied):
        tied &= tied.cumsum(axis=1) <= count - above.sum(axis=1, keepdims=True)
    return above | tied


def _score_bucket_candidates(pools: pa.ListArray, degree: int) -> pa.RecordBatch:
    members, edges, start = pools.flatten(), [], 0
    vectors = _dequantize_vectors(members.field("vector"))
    cutoffs = members.field("worst").to_numpy()
    for end in pools.value_lengths().to_numpy().cumsum():
        similarity = (vectors[start:end] @ vectors[start:end].T).round(_DECIMALS)
        np.fill_diagonal(similarity, -np.inf)
        is_top_k = _top_k_mask(similarity, min(degree, end - start))
        row, column = np.nonzero(is_top_k & (similarity > cutoffs[start:end, None]))
        edges.append((start + row, start + column, similarity[row, column]))
        start = end
    rows, columns, similarities = map(np.concatenate, zip(*edges))
    symbols = members.field("symbol")
    ids = symbols.dictionary_encode().indices.to_numpy().astype(np.int64)
    unique_idx = np.unique(ids[rows] * len(ids) + ids[columns], return_index=True)[1]
    candidates = [
        symbols.take(rows[unique_idx]),
        symbols.take(columns[unique_idx]),
        similarities[unique_idx],
    ]
    return pa.record_batch(candidates, ["symbol", "neighbour", "similarity"])


def _score_batches(
    batches: Iterator[pa.RecordBatch], degree: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pools = batch["members"]
        chunk_size = math.ceil(
            _MEMBERS_AT_ONCE / pools.value_lengths().to_numpy().max(initial=1)
        )
        for start in range(0, len(pools), chunk_size):
            yield _score_bucket_candidates(pools.slice(start, chunk_size), degree)


def _offers(pools: DataFrame, degree: int) -> DataFrame:
    """Return the candidate edges in each pool that would improve a symbol's neighbour list."""
    members = F.sort_array(F.collect_list(F.struct("symbol", "vector", "worst"))).alias(
        "members"
    )
    grouped = pools.groupBy("pool").agg(members)
    return grouped.mapInArrow(partial(_score_batches, degree=degree), _EDGE_SCHEMA)


def _merge_candidate_edges(
    candidates: DataFrame, graph: DataFrame | None, degree: int
) -> DataFrame:
    edges = candidates.withColumn("is_new", F.lit(True))
    if graph is not None:
        edges = edges.unionByName(
            graph.drop("place").withColumn("is_new", F.lit(False))
        )
    deduplicated = edges.groupBy("symbol", "neighbour").agg(
        F.max("similarity").alias("similarity"), F.bool_and("is_new").alias("is_new")
    )
    return materialize(_top_k_edges(deduplicated, "symbol", "neighbour", degree))


def _run_nn_descent(
    vectors: DataFrame,
    graph: DataFrame,
    count: int,
    degree: int,
    convergence_threshold: float,
) -> DataFrame:
    """Run NN-Descent until both the primary pools and the hubs' overflow pools converge.

    Overflow pools are deferred until the primary pools converge, as most early edges get replaced.
    """
    use_overflow = False
    while True:
        pools = _neighbour_pools(vectors, graph, degree).filter(
            (F.col("pool.turn") > 0) == use_overflow
        )
        graph = _merge_candidate_edges(_offers(pools, degree), graph, degree)
        results = graph.filter(F.col("place") <= count)
        update_rate = results.agg(F.avg(F.col("is_new").cast("int"))).first()[0]
        has_converged = not update_rate or update_rate < convergence_threshold
        if has_converged and use_overflow:
            return graph
        use_overflow = has_converged


def _rerank_by_exact_cosine(
    vectors: DataFrame, graph: DataFrame, count: int
) -> DataFrame:
    """Rerank each symbol's top ``2 * count`` edges by exact cosine and keep the top ``count``."""

    @F.arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (to_matrix(left) * to_matrix(right)).sum(axis=1).round(_DECIMALS)
        )

    edges = (
        graph.filter(F.col("place") <= 2 * count)
        .join(vectors.toDF("neighbour", "other"), "neighbour")
        .join(vectors, "symbol")
        .select("symbol", "neighbour", cosine("vector", "other").alias("similarity"))
    )
    return materialize(_top_k_edges(edges, "symbol", "neighbour", count))


def _compute_exact_cutoffs(
    vectors: DataFrame, count: int, trial_symbols: int
) -> DataFrame:
    """Compute ``cutoff``, the exact ``count``-th highest similarity, for hash-sampled symbols."""
    sample = (
        vectors.orderBy(F.xxhash64("symbol"), "symbol").limit(trial_symbols).toArrow()
    )

    def find_local_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = sample["symbol"].combine_chunks()
        top_k = np.full((len(symbols), count), -np.inf)
        for batch in batches:
            for start in range(0, batch.num_rows, _VECTORS_AT_ONCE):
                chunk = batch.slice(start, _VECTORS_AT_ONCE)
                similarity = to_matrix(sample["vector"]) @ to_matrix(chunk["vector"]).T
                self_idx = (
                    pc.index_in(chunk["symbol"], symbols).fill_null(-1).to_numpy()
                )
                similarity[self_idx[self_idx >= 0], self_idx >= 0] = -np.inf
                top_k = np.partition(np.hstack([top_k, similarity]), -count)[:, -count:]
        row, column = np.nonzero(np.isfinite(top_k))
        yield pa.record_batch(
            [symbols.take(row), top_k[row, column]], ["symbol", "similarity"]
        )

    local_top_k = vectors.mapInArrow(
        find_local_top_k, "symbol string, similarity double"
    )
    global_top_k = _top_k_edges(local_top_k, "symbol", "similarity", count)
    return materialize(
        global_top_k.groupBy("symbol").agg(F.min("similarity").alias("cutoff"))
    )


def _estimate_recall(results: DataFrame, cutoffs: DataFrame) -> float:
    """Return the fraction of sampled results that reach their cutoff, or 1 for an empty sample."""
    is_hit = F.col("similarity") >= F.col("cutoff") - _TIE_TOLERANCE
    recall = results.join(cutoffs, "symbol").agg(F.avg(is_hit.cast("int"))).first()[0]
    return 1.0 if recall is None else recall


def find_nearest_neighbours(
    vectors: DataFrame,
    count: int = 5,
    degree: int = 20,
    hash_tables: int = 8,
    convergence_threshold: float = 0.05,
    min_recall: float = 0.9,
    trial_symbols: int = 1_000,
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours for each symbol.

    ``vectors`` must hold materialized ``(symbol, vector)`` rows with unit-length vectors.

    The graph starts with ``degree`` neighbours per symbol. It has converged when an iteration
    replaces less than ``convergence_threshold`` of the results. The degree is doubled until recall
    on a sample of ``trial_symbols`` symbols reaches ``min_recall``. The standard error of that
    estimate is at most 0.016 for 1,000 symbols.
    """
    if min_recall > 1 or trial_symbols < 1:
        raise ValueError("min_recall must be at most 1, and trial_symbols at least 1.")
    vectors = vectors.select("symbol", "vector")
    degree = max(degree, count)
    quantized = _quantize_vectors(vectors)
    cutoffs = _compute_exact_cutoffs(vectors, count, trial_symbols)
    graph = None
    while True:
        # Larger LSH buckets link disconnected components and eventually cover all symbols.
        pools = _build_lsh_buckets(quantized, hash_tables, degree)
        graph = _merge_candidate_edges(_offers(pools, degree), graph, degree)
        graph = _run_nn_descent(quantized, graph, count, degree, convergence_threshold)
        results = _rerank_by_exact_cosine(vectors, graph, count)
        if _estimate_recall(results, cutoffs) >= min_recall:
            return results.select("symbol", "place", "neighbour", "similarity")
        degree *= 2
