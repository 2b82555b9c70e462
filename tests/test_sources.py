"""Tests for settings, raw files, CSV parsing and the relational database source."""

import csv
import os
import random
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from barloom import workspace
from barloom.functions.csv_text import split_record
from barloom.operators.dedup import latest_bars
from barloom.plans import extract, operations
from barloom.plans.warehouse import Warehouse
from barloom.quality.completeness import normalize_symbol
from barloom.schema import BAR_COLUMNS, CSV_HEADER
from barloom.sinks.raw import RawFolder
from barloom.sources import raw_csv, settings
from barloom.sources.settings import Settings
from barloom.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    bar,
    create_dataframe,
    session_settings,
    collect_sorted_tuples,
)

EDGE_CASE_SYMBOLS = ' A|A | |A"B|"|A,B|#A|A\\|Ж\u00a0|A\nB|A\r\nB|A\r|null'.split("|")


def changes(spark, *pairs):
    return create_dataframe(
        spark, [(index, *pair) for index, pair in enumerate(pairs)], "app_settings"
    )


@pytest.mark.parametrize(
    ("pairs", "expected", "is_valid"),
    [
        ([], Settings(15, "hdfs", "INTRADAY"), True),
        ([("interval_minutes", " 5")], Settings(None, "hdfs", "INTRADAY"), False),
        ([("interval_minutes", "0")], Settings(0, "hdfs", "INTRADAY"), False),
        (
            [("object_storage", "s3"), ("object_storage", "")],
            Settings(15, "", "INTRADAY"),
            False,
        ),
        ([("time_series_interval", "monthly")], Settings(15, "hdfs", "MONTHLY"), True),
    ],
)
def test_settings_override_defaults(spark, pairs, expected, is_valid):
    actual = settings.read_settings(changes(spark, *pairs))
    assert (actual, actual.is_valid) == (expected, is_valid)


def test_setting_lookup_returns_latest_value_per_case_sensitive_key(spark):
    history_df = changes(spark, ("note", "old"), ("note", ""))
    assert settings.get_current_values(history_df, "note", "Note") == {"note": ""}
    updated_df = settings.with_setting(history_df, "Note", "new")
    assert settings.get_current_values(updated_df, "note", "Note") == {
        "note": "",
        "Note": "new",
    }


def test_split_record_matches_csv_module(spark):
    rng = random.Random(8)
    lines = {"".join(rng.choices('a ,"\\', k=rng.randint(1, 9))) for _ in range(3_000)}
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    for line, fields in df.withColumn("fields", F.expr(split_record("line"))).collect():
        # An unclosed quote makes csv.reader consume the next line as part of the same record.
        records = list(csv.reader([line, "next"]))
        assert fields == (records[0] if len(records) == 2 else None), line


def test_snapshot_round_trips_edge_case_bars(spark, tmp_path):
    rows = [
        bar(symbol, "2024-03-10 02:30:00.000250", -0.0001)
        for symbol in EDGE_CASE_SYMBOLS
    ]
    bars_df = create_dataframe(spark, [*rows, bar(None, None, None, None)]).select(
        *BAR_COLUMNS
    )
    folder = RawFolder(spark, tmp_path.as_uri())
    folder.add_snapshot(bars_df, "first")
    folder.add_snapshot(bars_df, "first")
    Warehouse(spark, "exact", str(tmp_path / "_house")).declare_csv_store(
        "store", folder.path
    )
    assert_tables_equal(spark.table("exact.store"), bars_df)
    first_lines = {
        path.read_text().partition("\n")[0] for path in tmp_path.glob("*/*.csv")
    }
    assert first_lines == {CSV_HEADER}


@pytest.fixture
def raw_folder(tmp_path):
    """Create synthetic CSVs: a long one with CRLF and a malformed line, one headerless, one empty."""
    folder = tmp_path / "raw"
    (folder / "older").mkdir(parents=True)
    lines = [
        CSV_HEADER,
        *[f"2024-01-02 10:00:00,1,1,1,1,{n},Ж" for n in range(200)],
        "",
        "cut,off",
    ]
    (folder / "1_Ж +%.csv").write_bytes("\r\n".join(lines).encode())
    headerless_csv = (
        "2024-01-31,1,1,1,1,5,GONE\n" + "2024-01-31,1,1,1,1,2000000000,BIG\n" * 2
    )
    (folder / "older" / "2_BIG.csv").write_text(headerless_csv)
    (folder / "3_NONE.csv").touch()
    return folder


SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "1000"}


def test_line_offsets_are_correct_across_splits(spark, raw_folder):
    expected = []
    for path in raw_folder.rglob("*.csv"):
        offset = 0
        for line in path.read_bytes().splitlines(keepends=True):
            expected.append((path.name, offset, line.decode().rstrip("\r\n")))
            offset += len(line)
    with session_settings(spark, SMALL_SPLITS_CONF):
        assert collect_sorted_tuples(
            raw_csv.read_lines(spark, str(raw_folder))
        ) == sorted(expected)


def test_raw_folder_report_sums_volume_by_symbol(spark, raw_folder, tmp_path):
    output_dir = tmp_path / "report"
    with session_settings(spark, SMALL_SPLITS_CONF):
        operations.report_raw_folder(spark, str(raw_folder), str(output_dir))
    text = "".join(path.read_text() for path in sorted(output_dir.glob("part-*")))
    assert text == f"BIG\t4000000000\nunknown\t0\nЖ\t{sum(range(200))}\n"
    with pytest.raises(FileExistsError):
        operations.report_raw_folder(spark, str(raw_folder), str(output_dir))


def test_raw_folder_import_builds_input_tables_with_latest_load_precedence(
    spark, raw_folder, tmp_path
):
    (raw_folder / "correction.csv").write_text(
        f"{CSV_HEADER}\n2024-01-02 10:00:00,1,1,1,1,-7,Ж"
    )
    os.utime(raw_folder / "correction.csv", (86_400, 86_400))
    data_dir = str(tmp_path / "tables")
    assert collect_sorted_tuples(
        operations.import_raw_folder(spark, str(raw_folder), data_dir)
    ) == [
        ("intraday", None, 201),
        ("monthly", None, 2),
        ("quarantine", "blank", 1),
        ("quarantine", "field_count", 1),
    ]
    latest_df = latest_bars(read_table(spark, data_dir, "time_series"))
    assert collect_sorted_tuples(latest_df, "arrival_id", "volume", "loaded_at") == [
        (203, -7, datetime(1970, 1, 2))
    ]
    monthly_df = read_table(spark, data_dir, "monthly_series")
    assert (
        collect_sorted_tuples(monthly_df, "loaded_at")
        == [(datetime(1970, 1, 1, 0, 0, 2),)] * 2
    )


def test_database_full_and_date_partitioned_reads_return_same_bars(spark):
    times = (
        "2024-03-09 23:59:59.999999",
        "2024-03-10",
        "2024-03-10 02:30",
        "2024-03-11",
    )
    rows = [
        bar(symbol, time, -1.2345, None, open=None)
        for symbol in EDGE_CASE_SYMBOLS
        for time in times
    ]
    bars_df = create_dataframe(spark, [*rows, bar("TIMELESS", None)]).select(
        *BAR_COLUMNS
    )
    database = extract.get_session_database(spark)
    database.create_bars(bars_df.dropna(subset="bar_time"), "bars")
    database.execute("INSERT INTO bars VALUES ('TIMELESS', NULL, 10, 10, 10, 10, 100)")
    by_day_df = database.read_days("bars", [date(2024, 3, day) for day in (9, 10, 11)])
    dated_df = bars_df.withColumn("range_date", F.col("bar_time").cast("date"))
    assert_tables_equal(by_day_df, dated_df.dropna(subset="bar_time"))
    assert database.read_days("bars", []).count() == 0
    for partition_bounds in (
        [],
        [date(2024, 3, 10)],
        [date(2024, 3, 10), date(2024, 3, 11)],
    ):
        assert_tables_equal(database.read_bars("bars", partition_bounds), bars_df)


def test_database_reads_native_timestamps_and_csv_header_column_names(spark):
    database = extract.get_session_database(spark)
    price_columns = ", ".join(
        f'"{name}" DECIMAL(9, 4)' for name in ("open", "high", "low", "close")
    )
    columns = f'"timestamp" TIMESTAMP, {price_columns}, "volume" INT, "symbol" CHAR(1)'
    database.execute(f"CREATE TABLE t ({columns})")
    database.execute("INSERT INTO t VALUES ('2024-01-02 00:00:00', 1, 1, 1, 1, 5, 'A')")
    actual_df = database.read_bars("t", cuts=[date(2024, 1, 1), date(2024, 1, 2)])
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        create_dataframe(spark, [bar("A", "2024-01-02", 1, 5)]), *BAR_COLUMNS
    )


def test_normalize_symbol_follows_unicode_rules(spark):
    expected_by_symbol = {
        "\t straße\u00a0": "STRASSE",
        "iı.öl": "II.ÖL",
        "a b\n": "A B\n",
    }
    df = spark.createDataFrame(
        [(symbol,) for symbol in expected_by_symbol], "symbol string"
    )
    assert (
        dict(df.select("symbol", normalize_symbol(F.col("symbol"))).collect())
        == expected_by_symbol
    )


def test_scratch_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_scratch_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///scratch/"
    assert workspace.new_scratch_path(cluster_session, "job").startswith(
        "hdfs:///scratch/barloom/job-"
    )
