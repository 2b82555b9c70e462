"""Corpus tables, each stored at ``<data_dir>/<name>.parquet`` as a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.tables import table_path

COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its fixed schema."""
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in COLUMNS[name].items()
    )
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
