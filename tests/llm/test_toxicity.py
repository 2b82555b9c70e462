"""Tests for the toxicity classifier."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barloom.llm import queries, toxicity
from barloom.llm.toxicity import ToxicityModel, ngram_buckets
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    rows_equal,
    with_conflicting_columns,
    words,
)
from tests.support import get_physical_plan, read_rows, collect_sorted_tuples

# Made-up insults.
INSULTS = ["blörgwit", "snarfhead", "grumbucket"]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def generate_comment(seed: int, is_toxic: bool, length: int = 40) -> str:
    rng = random.Random(seed)
    tokens = rng.choices(words(300, "vocabulary"), k=length)
    return " ".join(tokens + rng.sample(INSULTS, 2 * is_toxic))


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs_df = documents(
        spark,
        [*[(n, generate_comment(n, n % 5 == 0)) for n in range(300)], (300, None)],
    )
    label_rows = [
        *[(n, int(n % 5 == 0)) for n in range(300)],
        (300, 0),
        (1, None),
        (None, 1),
        (5, 0),
    ]
    return ToxicityModel.train(
        with_conflicting_columns(docs_df), labels(spark, label_rows)
    )


def test_features_are_distinct_lowercase_character_ngrams(monkeypatch):
    text = "Ärger über 日本語 ärger"
    padded = f" {text.lower()} "
    ngrams = {
        padded[n : n + size]
        for size in (4, 5, 6)
        for n in range(len(padded) - size + 1)
    }
    unchunked_buckets = ngram_buckets(text.encode())
    assert len(unchunked_buckets) == len(ngrams) and len(ngram_buckets(b"")) == 0
    monkeypatch.setattr(toxicity, "PORTION_BYTES", 3)
    assert np.array_equal(ngram_buckets(text.upper().encode()), unchunked_buckets)


def test_log_count_ratios_use_smoothed_per_class_frequencies(spark):
    rows = [(b"aa", 1)] * 30 + [(b"aa", 0)] * 2 + [(b"bb", 0)] * 88
    sample_df = spark.createDataFrame(rows, "text binary, label int")
    ratios = dict(zip(*toxicity._log_count_ratios(sample_df)))
    toxic_frequency = (30 + 0.25) / 30
    clean_frequency = (2 + 0.75) / 90
    assert ratios[ngram_buckets(b"aa")[0]] == pytest.approx(
        math.log(toxic_frequency / clean_frequency)
    )
    assert len(ratios) == 2 and ratios[ngram_buckets(b"bb")[0]] < 0


def test_detects_insult_variants_and_insults_at_end_of_long_text(spark, model):
    rows = [
        (1, "such SNARFHEADED blörgwits"),
        (2, generate_comment(1_000, True, length=200_000)),
        (3, generate_comment(1_000, False, length=200_000)),
        (4, " ".join(words(200_000, "varied"))),
    ]
    scored_df = model.score(documents(spark, rows))
    assert collect_sorted_tuples(scored_df, "doc_id", "predicted") == [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
    ]


def test_all_discriminative_ngrams_have_nonzero_weights(spark):
    pages = [" ".join(words(1_500, class_name)) for class_name in ("clean", "toxic")]
    docs_df = documents(spark, [(n, f"{pages[n % 2]} {n}") for n in range(40)])
    model = ToxicityModel.train(docs_df, labels(spark, [(n, n % 2) for n in range(40)]))
    discriminative_buckets = np.setxor1d(
        *(ngram_buckets(page.encode()) for page in pages)
    )
    assert len(discriminative_buckets) > 50_000
    assert np.isin(discriminative_buckets, model.buckets[model.weights != 0]).all()


def test_heavily_duplicated_long_toxic_page_does_not_mask_other_insults(spark):
    # A synthetic 20 KB page containing one made-up insult.
    page = " ".join([*words(3_000, "page"), "zonkbrain"])
    rows = [
        (n, generate_comment(n, n % 5 == 0) if n < 300 else page) for n in range(450)
    ]
    labels_df = labels(spark, [(n, int(n % 5 == 0 or n >= 300)) for n in range(450)])
    model = ToxicityModel.train(documents(spark, rows), labels_df)
    held_out_ids = range(1_000, 1_200)
    scored_df = model.score(
        documents(spark, [(n, generate_comment(n, n % 5 == 0)) for n in held_out_ids])
    )
    assert collect_sorted_tuples(scored_df, "doc_id", "predicted") == [
        (n, int(n % 5 == 0)) for n in held_out_ids
    ]


def test_deduplication_assigns_majority_label(spark):
    rows = [("a", 0), ("a", 0), ("a", 1), ("b", 0), ("b", 1), (None, 0), ("", 0)]
    deduplicated_df = toxicity._deduplicate_texts(
        spark.createDataFrame(rows, "text string, label int")
    )
    assert collect_sorted_tuples(deduplicated_df) == [(b"", 0), (b"a", 0), (b"b", 1)]


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores = queries.toxicity_scores(spark, str(data_dir))
    assert "Exchange" not in get_physical_plan(scores)
    scores = scores.toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.7)).all()
    held_out_pdf = scores[scores.held_out].merge(
        pq.read_table(data_dir / "labels.parquet").to_pandas()
    )
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.8
    assert held_out_pdf.toxic[held_out_pdf.predicted == 1].mean() > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    rows = read_rows(f"{sample}/labels.parquet")
    for row in rows:
        row["toxic"] ^= zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    schema = pq.read_schema(f"{sample}/labels.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    baseline_model, flipped_label_model = (
        queries.toxicity_model(spark, data_dir) for data_dir in (sample, str(tmp_path))
    )
    assert np.array_equal(baseline_model.buckets, flipped_label_model.buckets)
    assert baseline_model.weights == pytest.approx(
        flipped_label_model.weights, abs=1e-6
    )


def test_handles_edge_case_rows(spark, model):
    scored_df = model.score(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert rows_equal(
        collect_sorted_tuples(scored_df, "doc_id", "text"), make_edge_case_rows()
    )
    scores = dict(collect_sorted_tuples(scored_df, "text", "score"))
    assert scores[None] == scores[""] == pytest.approx(1 / (1 + math.exp(-model.bias)))
    assert all(0 <= score <= 1 for score in scores.values())
    assert_conflicting_columns_preserved(scored_df)
    assert collect_sorted_tuples(model.score(documents(spark, []))) == []


@pytest.mark.parametrize(
    ("rows", "score"),
    [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4), ([(1, 0), (2, 1)], 1 / 2)],
    ids=["no labels", "one class", "no evidence"],
)
def test_score_falls_back_to_class_prior_without_informative_features(
    spark, rows, score
):
    docs_df = documents(spark, [(1, "some text"), (2, "more text")])
    scored_df = ToxicityModel.train(docs_df, labels(spark, rows)).score(docs_df)
    assert (
        collect_sorted_tuples(scored_df, "score", "predicted")
        == [(pytest.approx(score), 0)] * 2
    )
