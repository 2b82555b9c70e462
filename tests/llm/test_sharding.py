"""Tests for shuffling documents into shards with a Feistel permutation."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.llm import queries
from barloom.llm.sharding import assign_shards, feistel_permute, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    rows_equal,
    with_conflicting_columns,
)
from tests.support import (
    get_physical_plan,
    read_rows,
    session_settings,
    collect_sorted_tuples,
)


def collect_permuted_indices(spark, count: int, seed: int) -> list[int]:
    permuted_df = spark.range(count).select(feistel_permute(F.col("id"), count, seed))
    return [index for (index,) in permuted_df.collect()]


@pytest.mark.parametrize("count", [1, 2, 3, 5, 10, 17, 64, 101, 10_001])
def test_feistel_output_is_a_permutation_for_any_count(spark, count):
    assert sorted(collect_permuted_indices(spark, count, seed=count)) == list(
        range(count)
    )


def test_permutation_is_uncorrelated_with_input_order_and_other_seeds(spark):
    first_permutation, second_permutation = (
        collect_permuted_indices(spark, 5_000, seed) for seed in (0, 1)
    )
    correlations = np.corrcoef(
        [
            range(5_000),
            first_permutation,
            second_permutation,
            np.roll(first_permutation, 1),
        ]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.05


def test_shard_and_slot_depend_only_on_id_rank(spark):
    ids = sorted({n**3 - 10**6 for n in range(500)} | {-(2**63), 2**63 - 1})
    docs_df = documents(spark, [(doc_id, "copy") for doc_id in ids])
    expected = [
        (n, position % 7, position // 7)
        for n, position in zip(ids, collect_permuted_indices(spark, len(ids), 3))
    ]
    for partitions in (1, 13):
        with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
            sharded_df = assign_shards(
                docs_df.repartition(partitions), shards=7, seed=3
            )
            assert (
                collect_sorted_tuples(sharded_df, "doc_id", "shard", "slot") == expected
            )


def test_manifest_is_balanced_and_uses_no_python_operators(spark, sample):
    manifest_df = queries.shard_manifest(spark, sample)
    plan = get_physical_plan(manifest_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|RDD", plan)
    rows = read_rows(f"{sample}/documents.parquet")
    texts = {row["doc_id"]: row["text"].encode() for row in rows}
    expected_digests = [
        (n, len(text) + 16, zlib.crc32(text), "rows", None) for n, text in texts.items()
    ]
    assert rows_equal(
        collect_sorted_tuples(manifest_df.drop("shard", "slot")), expected_digests
    )
    expected_assignments = [
        (position % 40, position // 40) for position in range(len(texts))
    ]
    assert rows_equal(
        collect_sorted_tuples(manifest_df, "shard", "slot"), expected_assignments
    )


def test_each_shard_is_written_as_one_file_in_slot_order(spark, tmp_path):
    write_shards(
        documents(spark, [(n, str(n)) for n in range(50)]), str(tmp_path / "out"), 4
    )
    shards = [
        read_rows(path) for path in sorted(tmp_path.glob("out/shard=*/*.parquet"))
    ]
    slots = [[row["slot"] for row in shard] for shard in shards]
    assert slots == [list(range(size)) for size in (13, 13, 12, 12)]
    assert Counter(row["text"] for shard in shards for row in shard) == Counter(
        map(str, range(50))
    )


def test_assigns_a_slot_to_each_edge_case_row(spark):
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), shards=3
    )
    assert rows_equal(
        collect_sorted_tuples(sharded_df, "doc_id", "text"), make_edge_case_rows()
    )
    assert collect_sorted_tuples(sharded_df, "slot", "shard") == [
        divmod(n, 3) for n in range(len(make_edge_case_rows()))
    ]
    assert_conflicting_columns_preserved(sharded_df)
    assert collect_sorted_tuples(assign_shards(documents(spark, []), shards=3)) == []
    assert collect_sorted_tuples(
        assign_shards(documents(spark, [(None, "a")]), 3), "shard", "slot"
    ) == [(0, 0)]
