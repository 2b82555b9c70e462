"""Hadoop FileSystem helpers that handle local, ``hdfs://`` and ``s3a://`` paths uniformly.

These helpers only work with path metadata and small marker files, and never delete anything.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from barloom.workspace import generate_unique_suffix

# Writer options that make ``is_complete`` work on clusters that disable ``_SUCCESS`` markers.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_staging_path(path: str) -> str:
    """Return a unique hidden staging path in the same directory as ``path``."""
    return f"{path.rpartition('/')[0]}/_draft-{generate_unique_suffix()}"


def commit_staged_path(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staging path ``draft`` to ``path``, failing if the target already exists."""
    fs, target = _resolve(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    if not fs.rename(_resolve(spark, draft)[1], target):
        raise OSError(f"Could not rename {draft} to {path}")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing to a staging path and renaming it."""
    staging_path = make_staging_path(path)
    fs, hadoop_path = _resolve(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    commit_staged_path(spark, staging_path, path)
