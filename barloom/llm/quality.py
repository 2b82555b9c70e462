"""Quality filtering by perplexity under a model of trusted text (after Wenzek et al., 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.kneser_ney import KneserNeyModel
from barloom.operators.joins import HotKeys
from barloom.workspace import materialize

# Decimal places to round log-perplexity to. An exact quantile merges each task's counts per
# distinct value, so rounding bounds its memory use regardless of a language's document count.
DECIMALS = 3


def filter_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_broadcast_rows: int = 1_000_000
) -> DataFrame:
    """Return the rows whose id has at least one ``quality`` label of 1. Null ids never match.

    Up to ``max_broadcast_rows`` ids are broadcast to avoid shuffling the texts. Larger sets use a
    regular join, with the same result.
    """
    trusted_ids = materialize(
        labels.filter(F.col("quality") == 1).select("doc_id").distinct()
    )
    if trusted_ids.count() <= max_broadcast_rows:
        trusted_ids = F.broadcast(trusted_ids)
    return docs.join(trusted_ids, "doc_id", "left_semi")


def rate_quality(
    docs: DataFrame, model: KneserNeyModel, keep_quantile: float = 0.9
) -> DataFrame:
    """Return ``(doc_id, lang, n_bytes, perplexity, threshold, kept)`` for every row.

    Perplexity is per byte. Each language's ``threshold`` is the discrete ``keep_quantile`` quantile
    of perplexity over its non-empty texts, and all texts at or below it are ``kept``. A null
    ``lang`` is treated as a separate language. A null or empty text is scored on the end-of-text
    symbol alone and is never kept. Duplicate rows are counted individually.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError("The quantile must be above 0 and at most 1.")
    log_perplexity = F.round(-F.col("log_likelihood") / F.col("n_symbols"), DECIMALS)
    scored = model.score(docs.select("doc_id", "lang", "text")).select(
        "row.doc_id",
        F.struct("row.lang").alias("language"),
        (F.col("n_symbols") - 1).alias("n_bytes"),
        F.exp(log_perplexity).alias("perplexity"),
    )
    scored = materialize(scored)
    has_text = F.col("n_bytes") > 0
    quantile = F.expr(
        f"percentile_disc({keep_quantile}D) WITHIN GROUP (ORDER BY perplexity)"
    )
    thresholds = (
        scored.filter(has_text).groupBy("language").agg(quantile.alias("threshold"))
    )
    hot_keys = HotKeys.among(scored.groupBy("language").count(), ["language"])
    joined = hot_keys.join(scored, thresholds, spread_by="doc_id", how="left")
    is_kept = (has_text & (F.col("perplexity") <= F.col("threshold"))).alias("kept")
    return joined.select(
        "doc_id", "language.lang", "n_bytes", "perplexity", "threshold", is_kept
    )
