"""Per-stage and end-to-end tests for the corpus pipeline."""

from pyspark.sql import functions as F

import corpus_pipeline
from barloom.llm.tables import read_corpus_table
from barloom.workspace import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_tuples


def collect_stage_outputs(spark, docs_df, data_dir: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            docs_df := materialize(
                stage(spark, with_conflicting_columns(docs_df), data_dir)
            )
        )
    return results


def with_all_columns(docs_df):
    return docs_df.withColumns(
        {"source": F.lit("test"), "n_chars": F.length("text").cast("bigint")}
    )


def test_each_stage_processes_previous_stage_output(spark, sample):
    toxic_ids = {
        row["doc_id"] for row in read_rows(f"{sample}/labels.parquet") if row["toxic"]
    }
    sample_rows = read_rows(f"{sample}/documents.parquet")
    toxic_text = " ".join(
        row["text"] for row in sample_rows if row["doc_id"] in toxic_ids
    )
    clean_texts = {n: generate_text(6, n) for n in range(10)}
    passage = generate_text(8, "passage")
    rows = [
        *[(n, f"{text}\nAll rights reserved") for n, text in clean_texts.items()],
        (-20, f"{toxic_text}\n{passage}"),
        (21, f"all rights RESERVED\n{clean_texts[3].upper()}"),
        (22, f"{generate_text(9, 22)} {passage}"),
        (23, f"{passage} {generate_text(9, 23)}"),
        (24, passage),
        *make_edge_case_rows(),
    ]
    *stage_dfs, packed_df = collect_stage_outputs(
        spark, with_all_columns(documents(spark, rows)), sample
    )
    non_toxic, trimmed, deduplicated, final = (
        dict(collect_sorted_tuples(df, "doc_id", "text")) for df in stage_dfs
    )

    assert dict(rows).keys() - non_toxic.keys() == {-20}
    assert trimmed.items() >= clean_texts.items() and trimmed.keys() == non_toxic.keys()
    assert trimmed.keys() - deduplicated.keys() == {21, 901, 902}
    assert deduplicated.keys() - final.keys() == {24}
    assert (
        final.items()
        >= {**clean_texts, 22: deduplicated[22], 23: generate_text(9, 23)}.items()
    )
    assert {
        doc_id for (doc_id,) in collect_sorted_tuples(packed_df, "doc_id")
    } == final.keys()
    for stage_df in stage_dfs:
        assert stage_df.dtypes == read_corpus_table(spark, sample, "documents").dtypes
        assert stage_df.filter("NOT n_chars <=> length(text)").isEmpty()


def test_empty_input_produces_no_sequences(spark, sample):
    results = collect_stage_outputs(
        spark, with_all_columns(documents(spark, [])), sample
    )
    assert [df.count() for df in results] == [0] * 5


def test_retains_most_sample_documents_and_removes_exact_duplicates(spark, sample):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(f"{sample}/documents.parquet")
    }
    retained_ids = {
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            corpus_pipeline.run(spark, sample), "doc_id"
        )
    }
    assert (
        0.7 * len(texts)
        < len(retained_ids)
        == len({texts[doc_id] for doc_id in retained_ids})
    )
