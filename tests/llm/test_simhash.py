"""Tests for SimHash fingerprints, covering masks and near-duplicate grouping."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from barloom.llm import queries
from barloom.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    rows_equal,
    label_connected_components,
    with_conflicting_columns,
    words,
)
from tests.support import read_rows, collect_sorted_tuples


def simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(tokens[n : n + 3]) for n in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    ids, texts = zip(*sorted(rows))
    fingerprints = np.array([simhash(text) for text in texts], np.uint64)
    component_roots = label_connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    )
    return [
        (doc_id, int(fingerprint), ids[root])
        for doc_id, fingerprint, root in zip(ids, fingerprints, component_roots)
    ]


def collect_unsigned_groups(groups_df) -> list[tuple]:
    return [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in collect_sorted_tuples(groups_df)
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_differences_within_hamming_radius(radius):
    for fixed_mask in (0, covering_masks(3)[4]):
        masks = covering_masks(radius, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        for flipped_bits in combinations(free_bits, radius):
            assert any(mask & sum(flipped_bits) == 0 for mask in masks)


def test_sample_matches_brute_force(spark, sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(f"{sample}/documents.parquet")
    ]
    expected = [
        (n, f"{fingerprint:016x}", component)
        for n, fingerprint, component in brute_force_groups(rows)
    ]
    assert collect_sorted_tuples(queries.simhash_groups(spark, sample)) == expected
    assert any(doc_id != component for doc_id, _, component in expected)


@pytest.mark.parametrize(
    "bucket_rows", [1_024, 8], ids=["compared whole", "covered again"]
)
def test_dense_near_duplicate_groups_match_brute_force(spark, bucket_rows):
    rng = random.Random(1)
    base_words = words(200, "base")
    rows = []
    for doc_id in rng.sample(range(10_000), 500):
        edited_words = list(base_words)
        for _ in range(rng.randint(0, 3)):
            edited_words[rng.randrange(len(base_words))] = str(rng.random())
        rows.append((doc_id, " ".join(edited_words)))
    expected = brute_force_groups(rows)
    groups_df = near_duplicate_groups(documents(spark, rows), bucket_rows=bucket_rows)
    assert collect_unsigned_groups(groups_df) == expected
    assert (
        20
        < len({component for *_, component in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) - 50
    )


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    expected_groups = [
        (n, simhash(text), n if simhash(text) else -5)
        for n, text in make_edge_case_rows()
    ]
    assert rows_equal(
        collect_unsigned_groups(near_duplicate_groups(docs_df)), expected_groups
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    expected_rows = {
        (n, text)
        for n, text in make_edge_case_rows()
        if n == -5 or (text or "").strip()
    }
    assert rows_equal(
        collect_sorted_tuples(deduplicated_df, "doc_id", "text"), expected_rows
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
