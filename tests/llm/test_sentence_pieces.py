"""Tests for SentencePiece encoding (using a max-plus scan) and decoding."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from barloom.llm import queries
from barloom.llm.piece_lattice import (
    Chunk,
    PieceModel,
    find_best_states,
    load_model,
    max_plus_product,
)
from barloom.llm.sentence_pieces import decoded_text, encode_documents
from barloom.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    rows_equal,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_tuples

FRAGMENTS = "a|aaaa| |     |the|ing|tion|=|====|\n|▁|é|鼖|12".split("|")
TEXTS = st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=25).map("".join)


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(queries.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def bpe(model_path) -> PieceModel:
    return load_model(model_path)


def altered(model_path: str, output_dir: Path, **trainer_overrides) -> str:
    proto = ModelProto.FromString(Path(model_path).read_bytes())
    proto.trainer_spec.MergeFrom(TrainerSpec(**trainer_overrides))
    for piece_id, piece in enumerate(proto.pieces):
        # Use synthetic scores that sum exactly in single precision.
        piece.score = -(4 + piece_id % 61 / 4)
    (output_dir / "altered.model").write_bytes(proto.SerializeToString())
    return str(output_dir / "altered.model")


@pytest.fixture(scope="module")
def unigram(model_path, tmp_path_factory) -> PieceModel:
    output_dir = tmp_path_factory.mktemp("unigram")
    return load_model(altered(model_path, output_dir, model_type=TrainerSpec.UNIGRAM))


def encode_in_chunks(model: PieceModel, text: str, chunk_size: int) -> list[int]:
    text = model.processor.normalize(text)
    chunks = [
        Chunk(model, text, start, min(start + chunk_size, len(text)))
        for start in range(0, len(text), chunk_size)
    ]
    states = find_best_states([chunk.transfer_matrix() for chunk in chunks])
    return np.frombuffer(
        b"".join(map(Chunk.backtrace, chunks, states, states[1:])), "<u4"
    ).tolist()


@given(TEXTS, st.integers(1, 20))
@settings(deadline=None, max_examples=300)
def test_bpe_ids_match_sentencepiece_for_any_chunk_size(bpe, text, chunk_size):
    assert encode_in_chunks(bpe, text, chunk_size) == bpe.processor.encode(text)


@given(TEXTS, st.integers(1, 20))
@settings(deadline=None, max_examples=200)
def test_unigram_path_is_optimal_for_any_chunk_size(unigram, text, chunk_size):
    actual = encode_in_chunks(unigram, text, chunk_size)
    expected = unigram.processor.encode(text)
    assert unigram.processor.decode(actual) == unigram.processor.decode(expected)
    assert sum(unigram.processor.get_score(actual)) == sum(
        unigram.processor.get_score(expected)
    )


def test_max_plus_product_is_associative():
    a, b, c = (
        np.random.default_rng(n).integers(-9, 0, (n + 2, n + 3)) for n in range(3)
    )
    assert np.array_equal(
        max_plus_product(max_plus_product(a, b), c),
        max_plus_product(a, max_plus_product(b, c)),
    )


def test_sample_encoding_matches_sentencepiece_and_round_trips(spark, sample, bpe):
    rows = read_rows(f"{sample}/documents.parquet")
    token_ids_by_doc = {
        row["doc_id"]: bpe.processor.encode(row["text"]) for row in rows
    }
    expected = sorted(
        (doc_id, token_ids, len(token_ids), True)
        for doc_id, token_ids in token_ids_by_doc.items()
    )
    assert collect_sorted_tuples(queries.piece_encoding(spark, sample)) == expected


@pytest.mark.parametrize("chunk_chars", [7, 5_000])
def test_handles_edge_case_rows_and_texts_without_split_points(
    spark, model_path, chunk_chars
):
    rows = [
        *make_edge_case_rows(),
        (1, "a" * (3 * chunk_chars + 2)),
        (2, " " * 70 + "=" * 99),
    ]
    rows = [row for row in rows if len(row[1] or "") < 1_000 * chunk_chars]
    docs_df = with_conflicting_columns(documents(spark, rows))
    actual = collect_sorted_tuples(
        encode_documents(docs_df, model_path, chunk_chars), "doc_id", "ids"
    )
    encode = SentencePieceProcessor(model_file=model_path).encode
    expected = [(doc_id, *encode(text or "")) for doc_id, text in rows]
    assert rows_equal([(doc_id, *ids) for doc_id, ids in actual], expected)


def test_handles_empty_input(spark, model_path):
    assert (
        collect_sorted_tuples(encode_documents(documents(spark, []), model_path)) == []
    )


def test_decoding_handles_null_empty_and_invalid_utf8_input(spark, model_path, bpe):
    lead_byte_id = bpe.processor.piece_to_id("<0xE9>")
    id_lists = [None, [], bpe.processor.encode("  a\n鼖"), [lead_byte_id]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "n int, ids array<int>"
    )
    decoded_df = encoded_df.select("n", decoded_text("ids", model_path))
    assert collect_sorted_tuples(decoded_df) == list(
        enumerate([None, "", "  a\n鼖", "\ufffd"])
    )


def test_rejects_model_without_byte_fallback(model_path, tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        load_model(altered(model_path, tmp_path, byte_fallback=False))
