"""Tests for substring deduplication using sentence spans."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import queries, sentence_spans
from barloom.llm.sentence_spans import SpanRule, drop_repeated_spans, split_sentences
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    rows_equal,
    with_conflicting_columns,
    words,
)
from tests.support import read_rows, collect_sorted_tuples


def brute_force_spans(word_counts: list[int]) -> list[tuple]:
    def meets_min_length(span: tuple) -> bool:
        return sum(word_counts[slice(*span)]) >= (20 if span[1] - span[0] >= 3 else 24)

    spans = set()
    for boundary in range(len(word_counts) + 1):
        forward_spans = (
            (boundary, end) for end in range(boundary, len(word_counts) + 1)
        )
        backward_spans = ((start, boundary) for start in range(boundary, -1, -1))
        spans.update(
            next(filter(meets_min_length, candidates), None)
            for candidates in (forward_spans, backward_spans)
        )
    return sorted(spans - {None})


def brute_force_remove_spans(rows: list[tuple]) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        sentences, duplicate_indices = split_sentences(text.encode()), set()
        for start, end in brute_force_spans(
            [len(sentence.split()) for sentence in sentences]
        ):
            span = tuple(b" ".join(sentences[start:end]).lower().split())
            if span in seen:
                duplicate_indices.update(range(start, end))
            seen.add(span)
        retained_text = b"".join(
            sentence
            for index, sentence in enumerate(sentences)
            if index not in duplicate_indices
        )
        results.append((doc_id, retained_text.decode().split(), len(duplicate_indices)))
    return results


def test_splits_sentences_at_terminal_punctuation_and_line_breaks():
    sentences = ["One, 2.5 or so.  ", 'Is it "so?" ', "no stop\n\n", "文。", "rest"]
    assert split_sentences("".join(sentences).encode()) == [
        sentence.encode() for sentence in sentences
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 30), max_size=30))
def test_minimal_forward_and_backward_spans_match_brute_force(word_counts):
    assert list(zip(*SpanRule().spans(word_counts))) == brute_force_spans(word_counts)


def test_splits_long_sentence_into_short_clauses_case_insensitively():
    short_sentence, long_sentence = (
        ("  " + "é\t ".join(words(n, "talk"))).encode() for n in (40, 400)
    )
    assert split_sentences(short_sentence) == [short_sentence]
    clauses = split_sentences(long_sentence)
    assert b"".join(clauses) == long_sentence and all(
        1 <= len(clause.split()) <= 9 for clause in clauses
    )
    assert split_sentences(long_sentence.upper()) == [
        clause.upper() for clause in clauses
    ]


def test_sample_matches_brute_force_and_removed_ranges_reproduce_output(spark, sample):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(f"{sample}/documents.parquet")
    }
    actual = sorted(queries.repeated_passages(spark, sample).collect())
    expected = brute_force_remove_spans(list(texts.items()))
    assert [(row.doc_id, row.text.split(), row.n_removed) for row in actual] == expected
    assert 0.05 < sum(row.n_removed > 0 for row in actual) / len(actual) < 0.4
    for row in actual:
        text = texts[row.doc_id]
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert text == row.text


def test_keeps_first_occurrence_and_removes_duplicates(spark):
    passage = generate_text(7, "passage")
    short_text = "Yes. No. Maybe. Fine."
    unique_texts = [generate_text(3, n) for n in range(5)]
    rows = [
        (7, f"{unique_texts[0]} {passage.upper()}\n{unique_texts[1]}"),
        (3, f"{unique_texts[2]} {passage} {unique_texts[3]} {passage}"),
        (8, re.sub(" ", "  ", passage)),
        (None, f"{passage}\n{unique_texts[4]}"),
        (1, short_text),
        (2, short_text),
    ]
    assert collect_sorted_tuples(
        drop_repeated_spans(documents(spark, rows)), "doc_id", "text", "n_removed"
    ) == [
        (1, short_text, 0),
        (2, short_text, 0),
        (3, f"{unique_texts[2]} {passage} {unique_texts[3]} ", 7),
        (7, f"{unique_texts[0]} \n{unique_texts[1]}", 7),
        (8, "", 7),
        (None, unique_texts[4], 7),
    ]


def test_removes_long_duplicate_sentence_between_modified_sentences(spark):
    passage = generate_text(3, "long", length=25)
    rows = [(1, passage), (2, f"unfinished {passage[:-1]} and more.")]
    deduplicated_df = drop_repeated_spans(documents(spark, rows))
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "n_removed") == [
        (1, 0),
        (2, 1),
    ]


def test_removes_short_sentences_at_both_ends_of_duplicate_passage(spark):
    passage = f"Listen. {generate_text(2, 'long', length=25)} Thank you. Bye."
    rows = [
        (n, f"{generate_text(3, n)} {passage} {generate_text(3, -n)}") for n in (1, 2)
    ]
    deduplicated_df = drop_repeated_spans(documents(spark, rows))
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        rows[0],
        (2, f"{generate_text(3, 2)} {generate_text(3, -2)}"),
    ]


def test_detects_unpunctuated_45_word_duplicates_and_preserves_surrounding_text(spark):
    rows = [
        (
            n,
            " ".join(
                words(n % 13, ("before", n))
                + words(45, n // 2)
                + words(n % 7, ("after", n))
            ),
        )
        for n in range(400)
    ]
    for doc_id, text in collect_sorted_tuples(
        drop_repeated_spans(documents(spark, rows)), "doc_id", "text"
    ):
        removed_words = set(rows[doc_id][1].split()) - set(text.split())
        assert removed_words <= set(words(45, doc_id // 2))
        assert len(removed_words) >= 20 if doc_id % 2 else not removed_words


def test_single_repeated_word_produces_few_join_rows(spark):
    docs_df = documents(spark, [(1, "spam " * 50_000)])
    assert 0 < sentence_spans._find_repeated_spans(docs_df, SpanRule()).count() < 20


@pytest.mark.parametrize("partitions", [1, 7])
def test_smallest_id_keeps_shared_passage_regardless_of_partitioning(spark, partitions):
    shared_text = generate_text(6, "common")
    null_id_text = generate_text(6, "nameless")
    rows = [
        *[(n, shared_text) for n in (*range(60, 4, -1), 5, None)],
        *[(None, null_id_text)] * 2,
    ]
    deduplicated_df = drop_repeated_spans(
        documents(spark, rows).repartition(partitions)
    )
    expected = [(n, text if n == 5 or text == null_id_text else "") for n, text in rows]
    assert rows_equal(
        collect_sorted_tuples(deduplicated_df, "doc_id", "text"), expected
    )


def test_edge_case_rows_are_unchanged(spark):
    deduplicated_df = drop_repeated_spans(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert rows_equal(
        collect_sorted_tuples(deduplicated_df, "doc_id", "text", "n_removed"),
        [(*row, 0) for row in make_edge_case_rows()],
    )
    assert_conflicting_columns_preserved(deduplicated_df)
    assert drop_repeated_spans(documents(spark, [])).count() == 0
