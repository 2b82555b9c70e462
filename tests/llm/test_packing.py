"""Tests for tokenization and sequence packing with the minimum bin slack heuristic."""

import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product
from string import ascii_lowercase
from unittest import mock

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from barloom.llm import packing, queries
from barloom.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    plan_bins,
)
from barloom.llm.tokens import TextEncoder, pack_ids, resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    rows_equal,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_tuples

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return resolve_tokenizer_path(queries.WORD_VOCABULARY)


@pytest.fixture(scope="module", params=[queries.WORD_VOCABULARY, "byte_bpe_50k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    path = resolve_tokenizer_path(request.param)
    return TextEncoder(path, cache_bytes=5_000), Tokenizer.from_file(path)


def compute_expected_pieces(
    rows: list[tuple], tokenizer_path: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            pieces.append(
                (doc_id, piece, start, len(piece_ids), zlib.crc32(piece_ids.tobytes()))
            )
    return pieces


def get_sequence_lengths(packed_df) -> list[int]:
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*pieces) for pieces in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1]))
    return [sum(pieces[-1]) for pieces in sequences.values()]


@given(
    st.text("aZéÉßµªÿİΣς'sJ\u030c\u0301.,!?-*19 \n\x0b\x1c\x85\xa0日🙂", max_size=30)
    | st.text()
)
@example("a <|endoftext|> b<|startoftext|>. <|ENDOFTEXT|>")
@settings(deadline=None, max_examples=1_000)
def test_per_word_encoding_matches_tokenizer(encoders, text):
    encoder, tokenizer = encoders
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text.encode()) == pack_ids(expected)


def test_encoder_memory_is_bounded_with_many_distinct_words(spark):
    with mock.patch.object(packing, "TextEncoder", wraps=TextEncoder) as encoder_spy:
        corpus_pipeline.pack(spark, documents(spark, []), "")
    # Generate about half a million distinct synthetic words.
    suffixes = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)]
    encoder = TextEncoder(*encoder_spy.call_args.args)
    tracemalloc.start()
    try:
        for prefix in suffixes[:30]:
            encoder.encode(" ".join(prefix + suffix for suffix in suffixes).encode())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 48 << 20


@given(st.lists(st.integers(1, 40), max_size=9), st.integers(0, 60))
@settings(deadline=None, max_examples=300)
def test_subset_sum_solution_is_optimal(lengths, capacity):
    selected = solve_subset_sum(sorted(set(lengths)), Counter(lengths), capacity)
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert sum(selected) == max(total for total in sums if total <= capacity)
    assert Counter(selected) <= Counter(lengths)


def test_plan_bins_outperforms_best_fit_decreasing():
    assert list(plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == [
        ([5, 3, 2], 1),
        ([4, 3, 3], 1),
    ]


def test_plan_is_compact_and_complete_for_billions_of_pieces():
    rng = random.Random(2)
    counts = {length: rng.randint(1, 10**10 // length) for length in range(1, 2_049)}
    plan = list(plan_bins(counts, 2_048))
    packed_counts = Counter()
    for pattern, repeats in plan:
        packed_counts.update(
            {length: count * repeats for length, count in Counter(pattern).items()}
        )
    assert packed_counts == counts and all(sum(pattern) <= 2_048 for pattern, _ in plan)
    assert sum(len(pattern) for pattern, _ in plan) < 100_000


def test_sample_is_packed_close_to_the_lower_bound(spark, sample, vocabulary):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(f"{sample}/documents.parquet")
    ]
    packed_df = queries.packing_manifest(spark, sample)
    assert rows_equal(
        collect_sorted_tuples(packed_df, *PIECE_COLUMNS),
        compute_expected_pieces(rows, vocabulary, 2_048),
    )
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) == 2_048 and len(lengths) <= 1.01 * math.ceil(
        sum(lengths) / 2_048
    )


def test_packing_is_partition_independent_and_sequences_contain_their_pieces(
    spark, vocabulary
):
    docs_df = documents(
        spark, [(n, generate_text(n % 4, n % 9, length=3)) for n in range(200)]
    )
    packed_df = pack_documents(docs_df, vocabulary, capacity=32)
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(
        pack_documents(docs_df.repartition(7), vocabulary, capacity=32)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_handles_edge_case_rows_and_capacity_boundary(spark, vocabulary):
    rows = [*make_edge_case_rows(), (1, "a " * 2_047), (2, "a " * 2_048)]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)), vocabulary
    )
    assert rows_equal(
        collect_sorted_tuples(packed_df, *PIECE_COLUMNS),
        compute_expected_pieces(rows, vocabulary, 2_048),
    )
    boundary_pieces = collect_sorted_tuples(
        packed_df.filter("doc_id IN (1, 2)"), "doc_id", "length"
    )
    assert boundary_pieces == [(1, 2_048), (2, 1), (2, 2_048)]
    assert max(get_sequence_lengths(packed_df)) == 2_048
    assert pack_documents(documents(spark, []), vocabulary).count() == 0
