"""Ready-to-run corpus jobs. Each takes a SparkSession and the directory of the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.cap_filters import find_near_duplicate_vectors
from barloom.llm.kneser_ney import KneserNeyModel
from barloom.llm.lines import drop_common_lines
from barloom.llm.packing import pack_documents
from barloom.llm.permutation_index import PermutationIndex
from barloom.llm.quality import rate_quality, filter_trusted_documents
from barloom.llm.sentence_pieces import decoded_text, encode_documents
from barloom.llm.sentence_spans import drop_repeated_spans
from barloom.llm.sharding import assign_shards
from barloom.llm.simhash import near_duplicate_groups
from barloom.llm.tables import read_corpus_table
from barloom.llm.texts import to_utf8_bytes
from barloom.llm.tokens import resolve_tokenizer_path
from barloom.llm.toxicity import ToxicityModel

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    """Flag the third of the documents whose labels are held out to evaluate the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_load_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 50, count: int = 5
) -> DataFrame:
    """Find cosine nearest neighbours for embeddings whose id is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return PermutationIndex.build(vectors).search(queries, count)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report the removed ranges."""
    docs = _load_texts(spark, data_dir)
    return drop_repeated_spans(docs).select("doc_id", "text", "n_removed", "removed")


def embedding_groups(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.95
) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether to keep it."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = 40, seed: int = 0
) -> DataFrame:
    """Return each document's shard and slot after a seeded shuffle, with its size and checksum.

    The size includes 16 bytes of framing. The sharding strategy (``law``) is ``rows``, meaning
    shards are balanced by row count. Adding a shard would reassign all rows, so ``grown_shard`` is
    null.
    """
    return assign_shards(_load_texts(spark, data_dir), shards, seed).select(
        "doc_id",
        (F.octet_length(to_utf8_bytes("text")).cast("bigint") + 16).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    return encode_documents(_load_texts(spark, data_dir), model_path).select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (F.xxhash64(decoded_text("ids", model_path)) == F.col("text_hash")).alias(
            "round_trip"
        ),
    )


def perplexity_ratings(
    spark: SparkSession, data_dir: str, keep_quantile: float = 0.9
) -> DataFrame:
    """Return each document's perplexity and whether it is within its language's threshold.

    The model is trained on all documents labelled as high quality.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    trusted_docs = filter_trusted_documents(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return rate_quality(docs, KneserNeyModel.train(trusted_docs), keep_quantile)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the corpus labels, excluding the held-out set."""
    labels = read_corpus_table(spark, data_dir, "labels").withColumnRenamed(
        "toxic", "label"
    )
    docs = _load_texts(spark, data_dir)
    return ToxicityModel.train(docs, labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score (0 to 1) and whether it was held out of training."""
    scored = toxicity_model(spark, data_dir).score(_load_texts(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed sequence, offset and token id checksum of every document fragment."""
    docs = _load_texts(spark, data_dir)
    return pack_documents(
        docs, resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    ).drop("ids")


def common_line_report(
    spark: SparkSession, data_dir: str, min_documents: int = 10
) -> DataFrame:
    """Return each document's total and common line counts, and a digest of the remaining text."""
    cleaned = drop_common_lines(_load_texts(spark, data_dir), min_documents)
    digest = F.sha2(to_utf8_bytes("text"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)
