"""Tests for approximate nearest neighbour search with the permutation index."""

import numpy as np
import pytest

from barloom.llm import permutation_index, queries
from barloom.llm.permutation_index import InvertedFiles, PermutationIndex
from tests.llm.corpus import (
    cosine_similarity_matrix,
    embeddings,
    make_invalid_vectors,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_tuples


def validate_and_compute_recall(
    matches_df, vectors: np.ndarray, query_ids: range
) -> float:
    """Validate ranks and scores, then return recall@5, counting ties at rank 5 as hits."""
    similarities = cosine_similarity_matrix(vectors)
    rows = collect_sorted_tuples(matches_df)
    assert [row[:2] for row in rows] == [
        (n, rank) for n in query_ids for rank in range(1, 6)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in rows] == pytest.approx(
        [similarities[r[0], r[2]] for r in rows], abs=1e-12
    )
    fifth_best_scores = np.sort(similarities, axis=1)[:, -5]
    return np.mean(
        [score >= fifth_best_scores[query_id] - 1e-12 for query_id, _, _, score in rows]
    )


def test_inverted_files_compute_footrule_distance():
    permutations = np.random.default_rng(0).random((60, 30)).argsort(axis=1)
    query = permutations[0, :12].tolist()
    prefixes = permutations[:, :5]

    def get_rank(prefix: list[int], pivot: int) -> int:
        return prefix.index(pivot) if pivot in prefix else len(query)

    expected = [
        sum(
            abs(get_rank(query, pivot) - get_rank(prefix, pivot)) for pivot in range(30)
        )
        for prefix in prefixes.tolist()
    ]
    assert InvertedFiles(prefixes, 30).footrule(np.array(query)).tolist() == expected


def test_recall_on_the_sample(spark, data_root):
    rows = sorted(
        read_rows(data_root / "sf0.1/embeddings.parquet"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    matches_df = queries.nearest_embeddings(spark, str(data_root / "sf0.1"))
    assert (
        validate_and_compute_recall(matches_df, vectors, range(0, len(rows), 50)) >= 0.9
    )


def test_clustered_vectors_need_few_pivots_and_ties_break_by_id(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "QUERIES_PER_TASK", 5)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 24)).repeat(75, axis=0) + rng.normal(
        0, 0.3, (3_000, 24)
    )
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32)
    embeddings_df = embeddings(spark, enumerate(vectors))
    index = PermutationIndex.build(embeddings_df)
    matches_df = index.search(embeddings_df.filter("vec_id % 10 = 0"))
    assert validate_and_compute_recall(matches_df, vectors, range(0, 3_000, 10)) >= 0.95
    assert collect_sorted_tuples(matches_df.filter("query_id = 30"), "vec_id") == [
        (0,),
        (3,),
        (6,),
        (9,),
        (12,),
    ]
    assert index.calibrate(5, 0.98, 128, 512)[0] < len(index.pivots) / 10


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    base_rows = [
        (0, [1, 0, 0]),
        (0, [1, 0, 0]),
        (1, None),
        (1, [0, 2, 0]),
        (2, [-3, 0, 0]),
    ]
    rows = [*base_rows, (None, [1, 0, 0]), *make_invalid_vectors(3, first_id=10)]
    embeddings_df = with_conflicting_columns(embeddings(spark, rows))
    assert collect_sorted_tuples(
        PermutationIndex.build(embeddings_df).search(embeddings_df)
    ) == [
        (0, 1, 1, 0.0),
        (0, 2, 2, -1.0),
        (1, 1, 0, 0.0),
        (1, 2, 2, 0.0),
        (2, 1, 1, 0.0),
        (2, 2, 0, -1.0),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(0, None)], [(0, [1.0, 2.0])]], ids=["none", "null", "one"]
)
def test_returns_no_matches_with_fewer_than_two_vectors(spark, rows):
    embeddings_df = embeddings(spark, rows)
    assert (
        collect_sorted_tuples(
            PermutationIndex.build(embeddings_df).search(embeddings_df)
        )
        == []
    )
