"""Tests for product-code filters and near-duplicate embedding clustering."""

import numpy as np
import pytest

from barloom.llm import cap_filters, queries
from barloom.llm.cap_filters import find_near_duplicate_vectors
from barloom.llm.product_code import ProductCode
from barloom.llm.vectors import normalize_rows
from tests.llm.corpus import (
    cosine_similarity_matrix,
    embeddings,
    label_connected_components,
    make_invalid_vectors,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_tuples


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine, rng: np.random.Generator
) -> np.ndarray:
    """Generate unit vectors with exactly the given cosine similarity to the input vectors."""
    unit_vectors = normalize_rows(vectors)
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = cosine_similarity_matrix(vectors) >= 0.95
    labels = label_connected_components(adjacency)
    return [
        (n, adjacency[n].sum(), label, label == n) for n, label in enumerate(labels)
    ]


def test_list_decoding_returns_exactly_the_filters_meeting_threshold():
    code = ProductCode.design(rows=50, width=20, cosine=0.95, miss_rate=0.01)
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(30, 20)))
    filters = np.array(
        [[*first, *second] for first in code.words[0] for second in code.words[1]]
    )
    dot_products = np.hstack([vectors @ view @ filters.T for view in code.views])
    assert np.array_equal(
        code.decode(vectors), np.nonzero(dot_products >= code.threshold)
    )


@pytest.mark.parametrize("width", [8, 64, 300])
def test_pairs_at_similarity_threshold_share_a_filter(width):
    rng = np.random.default_rng(width)
    code = ProductCode.design(rows=2_000, width=width, cosine=0.95, miss_rate=1e-3)
    vectors = rng.normal(size=(1_000, width))
    left_hits, right_hits = (
        set(zip(*code.decode(v)))
        for v in (vectors, make_vectors_at_cosine(vectors, 0.95, rng))
    )
    assert len({pair_id for pair_id, _ in left_hits & right_hits}) >= 995


@pytest.mark.parametrize("tile_rows", [1_024, 16], ids=["whole buckets", "tiles"])
def test_synthetic_clusters_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(300, 64))
    chain = [base_vectors[:1]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    vector_sets = [
        base_vectors,
        *chain,
        3 * make_vectors_at_cosine(base_vectors[10:60], 0.9505, rng),
        make_vectors_at_cosine(base_vectors[60:110], 0.9495, rng),
        make_vectors_at_cosine(
            base_vectors[[1] * 150], rng.uniform(0.93, 1, (150, 1)), rng
        ),
        base_vectors[[1] * 20 + [2] * 40],
    ]
    vectors = rng.permutation(np.vstack(vector_sets)).astype(np.float32)
    result_df = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors)), tile_rows=tile_rows
    )
    assert collect_sorted_tuples(result_df) == brute_force_groups(vectors)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    def tiles_spy(members, tile_rows):
        tiles = original_tiles(members, tile_rows)
        tile_counts.append(tiles.count())
        return tiles

    original_tiles = cap_filters._tiles
    tile_counts = []
    monkeypatch.setattr(cap_filters, "_tiles", tiles_spy)
    vectors = make_vectors_at_cosine(
        np.ones((1_500, 64)), 0.9995, np.random.default_rng(3)
    ).astype(np.float32)
    result_df = find_near_duplicate_vectors(embeddings(spark, enumerate(vectors)))
    assert collect_sorted_tuples(result_df) == [
        (n, 1_499, 0, n == 0) for n in range(1_500)
    ]
    assert tile_counts == [0]


def test_sample_matches_brute_force(spark, sample):
    rows = sorted(
        read_rows(f"{sample}/embeddings.parquet"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_groups(np.array([row["embedding"] for row in rows]))
    assert collect_sorted_tuples(queries.embedding_groups(spark, sample)) == expected


def test_invalid_vectors_have_no_neighbors(spark):
    valid_rows = [
        (0, [1, 1, 1]),
        (0, [1, 1, 1]),
        (1, [3e38] * 3),
        (2, [1e-40] * 3),
        (3, [-1, -1, -1]),
    ]
    invalid_rows = make_invalid_vectors(3, first_id=10)
    df = with_conflicting_columns(
        embeddings(spark, [*valid_rows, (None, [1, 1, 1]), *invalid_rows])
    )
    singletons = [(n, 0, n, True) for n in (3, *dict(invalid_rows))]
    assert collect_sorted_tuples(find_near_duplicate_vectors(df)) == [
        *[(n, 2, 0, n == 0) for n in range(3)],
        *singletons,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(find_near_duplicate_vectors(embeddings(spark, []))) == []
    )
