"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Each vector is represented by its permutation prefix, the ordered list of its nearest pivots, and is
added with its rank to each of those pivots' posting lists. A query reads the posting lists of its
own nearest pivots, ranks the candidates by Spearman's footrule distance and reranks the closest by
exact cosine similarity (Amato, Gennaro and Savino, "MI-File", 2014).

The index is partitioned into segments by nearest pivot, and a query probes only the segments of
nearby pivots. The probe depth and footrule radius are calibrated on a sample for a target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.series import to_lists
from barloom.llm.vectors import Embeddings, as_matrix, normalize_rows, row_norms
from barloom.workspace import materialize

MAX_SEGMENT_ROWS = 16_384
QUERIES_PER_TASK = 8_192
# Minimum candidates to rerank per requested neighbour in each segment, even outside the radius.
SHORTLIST_PER_NEIGHBOUR = 4

_BLOCK_ROWS = 1_024
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


def _select_farthest_pivots(candidates: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` pivots by farthest-first traversal, which skips duplicate vectors."""
    selected = []
    max_similarity = np.full(len(candidates), -1.0)
    while len(selected) < count and max_similarity.min() < 1 - 1e-9:
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, candidates @ candidates[selected[-1]]
        )
    return candidates[selected]


def _pivot_order(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    distance = -(vectors @ pivots.T)
    nearest = distance.argpartition(length - 1, axis=1)[:, :length]
    order = np.take_along_axis(distance, nearest, axis=1).argsort(axis=1)
    return np.take_along_axis(nearest, order, axis=1).astype(np.int32)


def _permutation_prefix(pivots: np.ndarray, length: int) -> Column:
    @F.arrow_udf("array<int>")
    def find_nearest_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                vectors = as_matrix(batch.slice(start, _BLOCK_ROWS))
                yield to_lists(_pivot_order(vectors, pivots, length))

    return find_nearest_pivots("embedding")


class InvertedFiles:
    """Inverted index from each pivot to the rows whose prefix contains it, with its rank."""

    def __init__(self, prefixes: np.ndarray, pivot_count: int):
        self._size, self._length = prefixes.shape
        order = prefixes.argsort(axis=None, kind="stable")
        self._rows, self._ranks = np.divmod(order, self._length)
        self._starts = np.searchsorted(
            prefixes.ravel()[order], np.arange(pivot_count + 1)
        )

    def footrule(self, query: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance (sum of rank differences) from the query prefix.

        The query prefix must be at least as long as the indexed prefixes. A missing pivot is ranked
        just after the query's last pivot, so only shared pivots reduce the distance from its
        maximum and only the query's posting lists need to be read.
        """
        query_len = len(query)
        sizes = self._starts[query + 1] - self._starts[query]
        postings = np.repeat(
            self._starts[query + 1] - sizes.cumsum(), sizes
        ) + np.arange(sizes.sum())
        reductions = query_len - np.maximum(
            self._ranks[postings], np.repeat(np.arange(query_len), sizes)
        )
        max_distance = sum(range(query_len + 1)) + sum(
            range(query_len - self._length + 1, query_len + 1)
        )
        return max_distance - 2 * np.bincount(
            self._rows[postings], reductions, self._size
        )


def _search_segment(
    queries: pa.Table, segment: pa.Table, pivot_count: int, radius: float, count: int
) -> pa.Table:
    if not (queries.num_rows and segment.num_rows):
        return pa.table({})
    segment = segment.sort_by("vec_id")
    ids = segment["vec_id"].to_numpy()
    vectors = as_matrix(segment["embedding"])
    norms = row_norms(vectors)
    inverted_index = InvertedFiles(
        as_matrix(segment["prefix"]).astype(np.int32), pivot_count
    )
    shortlist_size = min(SHORTLIST_PER_NEIGHBOUR * count, len(ids) - 1)
    matches = []
    for query_id, vector, prefix in zip(
        queries["vec_id"], queries["embedding"], queries["prefix"]
    ):
        query_id = query_id.as_py()
        vector = np.asarray(vector.values, np.float64)
        distance = inverted_index.footrule(np.asarray(prefix.values))
        cutoff = max(radius, np.partition(distance, shortlist_size)[shortlist_size])
        candidates = np.flatnonzero((distance <= cutoff) & (ids != query_id))
        scores = (vectors[candidates] * vector).sum(axis=1) / (
            norms[candidates] * row_norms(vector)
        )
        top_k = np.argsort(-scores, kind="stable")[:count]
        matches.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )


def _top_k_matches(matches: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return matches.select("query_id", rank, *matches.columns[1:]).filter(
        F.col("rank") <= count
    )


def _exact_neighbour_prefixes(
    entries: DataFrame, sample: pa.Table, count: int
) -> pa.Table:
    """Find each sample vector's exact nearest neighbours and their prefixes by brute force.

    ``query_id`` is the row index within ``sample``.
    """
    ids = sample["vec_id"].to_numpy()
    vectors = normalize_rows(as_matrix(sample["embedding"]))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = vectors @ normalize_rows(as_matrix(batch["embedding"])).T
            scores[ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            rows = np.arange(len(ids))
            for _ in range(count):
                best = scores.argmax(axis=1)
                columns = {
                    "query_id": rows,
                    "vec_id": batch["vec_id"].take(best),
                    "score": scores[rows, best],
                    "prefix": batch["prefix"].take(best),
                }
                yield pa.record_batch(columns).filter(np.isfinite(columns["score"]))
                scores[rows, best] = -np.inf

    matches = entries.mapInArrow(search_batches, f"{_MATCH_SCHEMA}, prefix array<int>")
    return _top_k_matches(matches, count).toArrow()


@dataclass(frozen=True)
class PermutationIndex:
    """Pivots and materialised ``(vec_id, embedding, prefix)`` entries for all usable vectors."""

    vectors: Embeddings
    pivots: np.ndarray
    entries: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, max_pivots: int = 2_048, prefix_length: int = 32
    ) -> PermutationIndex:
        """Index every usable vector (see ``Embeddings``).

        For n vectors, selects up to 4 sqrt(n) pivots, capped at ``max_pivots``, from a sample four
        times that size.
        """
        embeddings = Embeddings.of(vectors)
        pivots = np.ones((1, embeddings.width))
        if pivot_count := min(max_pivots, 4 * math.isqrt(embeddings.count)):
            candidates = as_matrix(
                embeddings.sample(4 * pivot_count, seed=0)["embedding"]
            )
            pivots = _select_farthest_pivots(normalize_rows(candidates), pivot_count)
        prefix = _permutation_prefix(pivots, min(prefix_length, len(pivots)))
        return cls(
            embeddings,
            pivots,
            materialize(embeddings.usable.withColumn("prefix", prefix)),
        )

    def calibrate(
        self, count: int, recall: float, prefix_length: int, sample_size: int
    ) -> tuple[int, float]:
        """Return the probe depth and footrule radius that achieve ``recall`` on a sample."""
        sample = self.vectors.sample(sample_size, seed=1)
        if sample.num_rows < 2:
            return len(self.pivots), math.inf
        order = _pivot_order(
            as_matrix(sample["embedding"]), self.pivots, len(self.pivots)
        )
        depths, radii = [], []
        for match in _exact_neighbour_prefixes(self.entries, sample, count).to_pylist():
            query = order[match["query_id"]]
            prefix = np.array([match["prefix"]])
            depths.append(np.argmax(query == prefix[0, 0]) + 1)
            radii.extend(
                InvertedFiles(prefix, len(query)).footrule(query[:prefix_length])
            )
        # Split the allowed miss rate evenly between the depth and radius limits.
        depth, radius = np.quantile(
            [depths, radii], (1 + recall) / 2, axis=1, method="higher"
        )
        # Each pivot's cell contains its own vector, so count + 1 pivots yield enough candidates.
        return min(max(int(depth), count + 1), len(self.pivots)), float(radius)

    def search(
        self,
        queries: DataFrame,
        count: int = 5,
        recall: float = 0.98,
        prefix_length: int = 128,
        sample_size: int = 512,
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each usable query's top ``count`` matches.

        The entry with the query's own ``vec_id`` is excluded. If fewer than ``count`` remain, all
        are returned. Scores are exact cosine similarities in double precision, with ties broken by
        the smaller id. ``recall`` is calibrated against brute-force search on at most
        ``sample_size`` indexed vectors.
        """
        pivot_count = len(self.pivots)
        prefix_length = min(prefix_length, pivot_count)
        depth, radius = self.calibrate(count, recall, prefix_length, sample_size)
        entry_segment, probed_segments = self._segments(depth)

        query_vectors = Embeddings.of(queries, self.vectors.width)
        salt_count = max(
            1, math.ceil(query_vectors.count * depth / pivot_count / QUERIES_PER_TASK)
        )
        probes = query_vectors.usable.withColumn(
            "prefix", _permutation_prefix(self.pivots, max(depth, prefix_length))
        )
        probes = probes.select(
            "vec_id",
            "embedding",
            F.slice("prefix", 1, prefix_length).alias("prefix"),
            F.explode(probed_segments).alias("segment"),
            F.pmod(F.hash("vec_id"), F.lit(salt_count)).alias("lane"),
        )
        entries = self.entries.withColumn("segment", entry_segment).withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(salt_count - 1)))
        )
        search = partial(
            _search_segment, pivot_count=pivot_count, radius=radius, count=count
        )
        cogrouped = probes.groupBy("segment", "lane").cogroup(
            entries.groupBy("segment", "lane")
        )
        return _top_k_matches(cogrouped.applyInArrow(search, _MATCH_SCHEMA), count)

    def _segments(self, depth: int) -> tuple[Column, Column]:
        """Return expressions over ``prefix`` for an entry's segment and a query's probed segments.

        Entries are range-partitioned by nearest pivot into equal-sized segments, so small cells
        share a segment and a skewed cell is split across several.
        """
        nearest_pivot = F.col("prefix")[0]
        cell_sizes = dict(self.entries.groupBy(nearest_pivot).count().collect())
        offsets = F.lit(
            np.cumsum(
                [0, *(cell_sizes.get(pivot, 1) for pivot in range(len(self.pivots)))]
            )
        )
        segment_size = min(MAX_SEGMENT_ROWS, 8 * math.isqrt(self.vectors.count + 1))

        def get_pivot_segments(pivot: Column) -> Column:
            first = F.get(offsets, pivot)
            last = F.get(offsets, pivot + 1) - 1
            return F.sequence(
                F.floor(first / segment_size), F.floor(last / segment_size)
            )

        start = F.get(offsets, nearest_pivot)
        end = F.get(offsets, nearest_pivot + 1)
        entry_segment = F.floor(
            (start + F.pmod(F.xxhash64("vec_id"), end - start)) / segment_size
        )
        return entry_segment, F.array_distinct(
            F.flatten(F.transform(F.slice("prefix", 1, depth), get_pivot_segments))
        )
