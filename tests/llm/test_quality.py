"""Tests for the Kneser-Ney language model and perplexity-based quality scoring."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from barloom.llm import queries
from barloom.llm.documents import labelled_texts
from barloom.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNeyModel, discounts
from barloom.llm.quality import rate_quality, filter_trusted_documents
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    rows_equal,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_tuples


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            self.discounts[length] = (0, *discounts(Counter(counts.values())))
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[bytes]:
        padded = b"\xfe" * (self.order - 1) + (text or "").encode() + b"\xff"
        return [padded[n : n + self.order] for n in range(len(padded) - self.order + 1)]

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 255
        lower_order_prob = self.probability(ngram[1:])
        next_counts = self.following.get(ngram[:-1])
        if not next_counts:
            return lower_order_prob
        order_discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            order_discounts[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (
            count - order_discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())


@pytest.fixture(scope="module")
def labelled(sample) -> list[tuple]:
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_rows(f"{sample}/labels.parquet")
    }
    rows = read_rows(f"{sample}/documents.parquet")
    return [
        (r["doc_id"], r["text"], r["lang"], quality_by_id.get(r["doc_id"]))
        for r in rows
    ]


@pytest.fixture(scope="module")
def model(spark, labelled) -> KneserNeyModel:
    return KneserNeyModel.train(
        documents(spark, [r for r in labelled if r[3] and r[0] % 4])
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        discounts({1: 5, 2: 1})
        == discounts({1: 1, 2: 1, 3: 99, 4: 1})
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order", [1, 3, 7])
def test_log_likelihoods_match_reference_model(spark, labelled, order):
    training_texts = [text for _, text, *_ in labelled[:25]]
    reference_model = ReferenceKneserNeyModel(training_texts, order)
    context = reference_model.grams(training_texts[0])[20][:-1]
    probabilities = [
        reference_model.probability(context + bytes([n]))
        for n in range(256)
        if n != 0xFE
    ]
    assert sum(probabilities) == pytest.approx(1)

    rows = [
        *[row[:2] for row in labelled[20:35]],
        (-1, ""),
        (-2, None),
        (-3, "ŽŽ 日本"),
    ]
    trained_model = KneserNeyModel.train(
        documents(spark, enumerate(training_texts)), order
    )
    actual = dict(
        collect_sorted_tuples(
            trained_model.score(documents(spark, rows)), "row.doc_id", "log_likelihood"
        )
    )
    for doc_id, text in rows:
        expected = sum(
            math.log(reference_model.probability(ngram))
            for ngram in reference_model.grams(text)
        )
        assert actual[doc_id] == pytest.approx(expected, rel=1e-5)


def test_keeps_held_out_high_quality_text_and_rejects_garbled_text(
    spark, labelled, model
):
    held_out_rows = [row[:3] for row in labelled if row[3] and row[0] % 4 == 0]
    garbled_rows = [
        (-1 - doc_id, text[::-1], lang) for doc_id, text, lang in held_out_rows
    ]
    rated_df = rate_quality(
        documents(spark, held_out_rows + garbled_rows), model, keep_quantile=0.5
    )
    assert (
        np.mean(
            [
                is_kept == (n >= 0)
                for n, is_kept in collect_sorted_tuples(rated_df, "doc_id", "kept")
            ]
        )
        > 0.97
    )


def test_threshold_is_exact_quantile_per_language(spark, sample, labelled):
    rated_pdf = queries.perplexity_ratings(spark, sample).toPandas()
    assert len(rated_pdf) == len(labelled) and rated_pdf.threshold.nunique() == 4
    for _, lang_pdf in rated_pdf.groupby("lang"):
        threshold = np.quantile(lang_pdf.perplexity, 0.9, method="inverted_cdf")
        assert (lang_pdf.threshold == threshold).all()
        assert (lang_pdf.kept == (lang_pdf.perplexity <= threshold)).all()
    retention_by_label = rated_pdf.kept.groupby(
        rated_pdf.doc_id.map({row[0]: row[3] for row in labelled})
    ).mean()
    assert retention_by_label[1] > 0.98 and retention_by_label[0] < 0.6


def test_handles_edge_case_rows(spark, model):
    rated_df = rate_quality(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model, 1.0
    )
    expected = [
        (n, None, len((text or "").encode()), bool(text))
        for n, text in make_edge_case_rows()
    ]
    assert rows_equal(
        collect_sorted_tuples(rated_df, "doc_id", "lang", "n_bytes", "kept"), expected
    )
    assert all(
        1 < value < math.inf
        for (value,) in collect_sorted_tuples(rated_df, "perplexity")
    )
    assert rate_quality(documents(spark, []), model).count() == 0


def test_empty_training_set_gives_equal_perplexity_and_keeps_all_documents(spark):
    rated_df = rate_quality(
        documents(spark, [(1, "a"), (2, "bcd")]),
        KneserNeyModel.train(documents(spark, [])),
        0.1,
    )
    assert (
        collect_sorted_tuples(rated_df, "perplexity", "kept")
        == [(pytest.approx(255, rel=1e-3), True)] * 2
    )


@pytest.mark.parametrize("max_broadcast", [1, 100])
def test_trusted_filter_returns_each_positively_labelled_row_once(spark, max_broadcast):
    docs_df = documents(
        spark, [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (4, "d"), (None, "e")]
    )
    label_rows = [(1, 1), (1, 1), (1, 0), (2, 1), (3, 0), (4, None), (None, 1), (9, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    trusted_df = filter_trusted_documents(docs_df, labels_df, max_broadcast)
    assert collect_sorted_tuples(trusted_df, "doc_id", "text") == [
        (1, "a"),
        (2, "b"),
        (2, "b"),
    ]


def test_labelled_sample_is_bounded_and_deterministic(spark):
    docs_df = documents(spark, [(n, str(n)) for n in range(500)])
    labels_df = docs_df.selectExpr("doc_id", "1 AS label")
    first_sample, second_sample = (
        collect_sorted_tuples(labelled_texts(docs_df, labels_df.repartition(n), 40))
        for n in (1, 5)
    )
    assert first_sample == second_sample and len(first_sample) == 40
