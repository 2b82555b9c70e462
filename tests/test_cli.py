"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from barloom import cli
from barloom.operators.dedup import deduplicate_bars
from barloom.plans import extract
from tests.support import (
    JOBS,
    bar,
    create_dataframe,
    collect_sorted_tuples,
    write_tables,
)

ROWS = [bar("A", "2024-01-02 10:00", volume=3), bar("A", "2024-01-04 10:00", volume=4)]


def test_every_job_has_a_subcommand():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in [*JOBS, "run_night", "report_raw_folder"])


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in jobs_doc] == []


def test_options_are_parsed_using_job_parameter_types():
    line = "recent_days_view --data-dir x --as-of 2024-02-29 --days 3 --sort-by=-percent_diff,date"
    options = cli.build_parser().parse_args(line.split())
    assert (options.as_of, options.days) == (date(2024, 2, 29), 3)
    assert options.sort_by == ["-percent_diff", "date"]
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["previous_day_mart", "--data-dir", "x", "--as-of", "today"]
        )


def test_save_option_writes_result_as_parquet(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", time_series=ROWS)
    output = str(tmp_path / "saved")
    cli.main(
        [
            "previous_day_mart",
            "--data-dir",
            data_dir,
            "--as-of=2024-01-03",
            "--save",
            output,
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output), "symbol", "total_volume"
    ) == [("A", 3)]


def test_publishes_and_prints_mart_from_full_database_table(spark, tmp_path, capsys):
    database = extract.get_session_database(spark)
    database.create_bars(deduplicate_bars(create_dataframe(spark, ROWS)), "bars")
    options = {
        "data-dir": write_tables(tmp_path / "tables"),
        "url": database.url,
        "table": "bars",
        "root": tmp_path / "lake",
        "run-time": "2024-01-05T01:00:00",
        "first-day": "2024-01-03",
        "driver": "org.apache.derby.jdbc.EmbeddedDriver",
        "user": "app",
        "connector": "json",
        "connector-options": f"path={tmp_path}/service/{{index}},compression=none",
    }
    cli.main(
        [
            "publish_from_database",
            *[f"--{name}={value}" for name, value in options.items()],
        ]
    )
    assert "|A     |7           |" in capsys.readouterr().out
    published_df = spark.read.json(f"{tmp_path}/service/symbol_mart")
    assert collect_sorted_tuples(published_df, "doc_id") == [("A|2024-01-04",)]
    assert (
        tmp_path / "lake/first_store/gold/2024_01_05__01_00_00.parquet/_SUCCESS"
    ).exists()
