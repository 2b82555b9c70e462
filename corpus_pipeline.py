"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus table directory.
All but the last return only the ``documents`` columns and drop any others. Null text is treated
as empty, and duplicate rows are removed by the near-duplicate stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.lines import drop_common_lines
from barloom.llm.packing import pack_documents
from barloom.llm.queries import WORD_VOCABULARY, toxicity_model
from barloom.llm.sentence_spans import drop_repeated_spans
from barloom.llm.simhash import drop_near_duplicates
from barloom.llm.tables import COLUMNS, read_corpus_table
from barloom.llm.tokens import resolve_tokenizer_path
from barloom.workspace import materialize

# Packing workers use a smaller cache because earlier stages have already filled the JVM heaps.
WORD_CACHE_BYTES = 48 << 20


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*[name for name in COLUMNS["documents"] if name in df.columns])


def _update_char_counts(df: DataFrame, removed_count_col: str) -> DataFrame:
    """Recompute ``n_chars`` where text was removed and return the document columns."""
    if "n_chars" in df.columns:
        char_count = F.when(F.col(removed_count_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        df = df.withColumn("n_chars", char_count)
    return _select_document_columns(df)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    scored_df = toxicity_model(spark, sf_dir).score(_select_document_columns(docs))
    return _select_document_columns(scored_df.filter(F.col("predicted") == 0))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. No rows are dropped."""
    return _update_char_counts(
        drop_common_lines(_select_document_columns(docs)), "n_dropped"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(
        _select_document_columns(docs), shingle_words=3, max_distance=3
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages and drop documents that become empty as a result."""
    deduped_df = drop_repeated_spans(_select_document_columns(docs))
    return _update_char_counts(
        deduped_df.filter((F.col("n_removed") == 0) | (F.col("text") != "")),
        "n_removed",
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents, returning one row per chunk with its token IDs, sequence and offset."""
    return pack_documents(
        docs, resolve_tokenizer_path(WORD_VOCABULARY), cache_bytes=WORD_CACHE_BYTES
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
