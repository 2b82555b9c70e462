"""Tests for the corpus job CLI."""

import runpy
import sys

from tests.support import read_rows


def test_job_saves_output(spark, sample, tmp_path, monkeypatch):
    output_path = str(tmp_path / "saved")
    args = [
        "shard_manifest",
        "--data-dir",
        sample,
        "--shards",
        "3",
        "--save",
        output_path,
    ]
    monkeypatch.setattr(sys, "argv", ["barloom.llm", *args])
    runpy.run_module("barloom.llm", run_name="__main__")
    shard_sizes = dict(
        spark.read.parquet(output_path).groupBy("shard").count().collect()
    )
    assert shard_sizes.keys() == {0, 1, 2}
    assert sum(shard_sizes.values()) == len(read_rows(f"{sample}/documents.parquet"))
