"""Test that streaming results match batch results across micro-batches and mid-batch failures."""

import os
import random
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barloom import files
from barloom.operators.joins import HotKeys
from barloom.plans.operations import follow_raw_folder
from barloom.sinks.raw import RawFolder
from barloom.sinks.table import StoredTable
from barloom.sources.tables import FILES_PER_BATCH_SETTING, read_table
from barloom.streaming.latest import KeyedUpsert
from barloom.streaming.store_match import StoreMatch, union_stores
from barloom.streaming.unique_bars import (
    DailyMart,
    SlidingActivity,
    TradingSessions,
    UniqueBars,
)
from tests import awkward_market
from tests.support import (
    JOBS,
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_tables_equal,
    bar,
    create_dataframe,
    to_datetime,
    rows_moved,
    run_sql,
    session_settings,
    inject_failure,
    to_arrow,
    collect_sorted_tuples,
    write_tables,
)

NUM_BATCHES = 3

# The table that each job writes last. A failure there leaves its other tables one batch ahead.
OUTPUT_TABLES = {
    "stream_daily_mart": "mart",
    "stream_distinct_bars": "bars",
    "stream_sliding_activity": "windows",
    "stream_trading_sessions": "sessions",
    "stream_keyed_upsert": "bars",
    "stream_latest_quote": "board",
    "stream_price_alerts": "last_quotes",
    "stream_store_match": "matches",
    "stream_reply_ingest": "receipts",
    "stream_bronze_load": "tallies",
}


def split_into_batches(
    table_name: str, rows: list, in_arrival_order: bool
) -> list[list]:
    if table_name in ("watchlists", "app_settings"):
        return [rows] + [[]] * (NUM_BATCHES - 1)
    if table_name == "time_series" and in_arrival_order:
        rows, batch_size = (
            sorted(rows, key=lambda row: row["arrival_id"]),
            len(rows) // NUM_BATCHES + 1,
        )
        # Every batch also includes duplicates of the oldest rows.
        return [
            rows[n * batch_size : (n + 1) * batch_size] + rows[:40]
            for n in range(NUM_BATCHES)
        ]
    rows = random.Random(9).sample(rows, len(rows))
    return [rows[n::NUM_BATCHES] for n in range(NUM_BATCHES)]


@pytest.mark.parametrize("job", OUTPUT_TABLES)
def test_stream_resumes_without_data_loss_or_duplicates(spark, tmp_path, job):
    data_dir = tmp_path / "tables"
    job_dir = str(tmp_path / "job")
    tables = awkward_market.tables(days=9)

    def write_batch_and_run(batch_id: int):
        for name, rows in tables.items():
            batch_rows = split_into_batches(name, rows, job == "stream_price_alerts")[
                batch_id
            ]
            (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                to_arrow(name, batch_rows),
                data_dir / f"{name}.parquet" / f"{batch_id}.parquet",
            )
        return JOBS[job](spark, str(data_dir), job_dir)

    write_batch_and_run(0)
    with inject_failure(files, "create_text", when=f"/{OUTPUT_TABLES[job]}/_versions"):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            write_batch_and_run(1)
    actual = write_batch_and_run(2)
    expected = run_sql(SQL_STATEMENTS[job], data_dir)
    assert expected.num_rows > 0
    assert_tables_equal(actual, expected)

    if job in ("stream_daily_mart", "stream_keyed_upsert"):
        null_key_rows = run_sql(
            "FROM time_series WHERE symbol IS NULL OR bar_time IS NULL", data_dir
        )
        assert_tables_equal(
            StoredTable(spark, f"{job_dir}/quarantine").read(), null_key_rows
        )


def test_late_bar_merges_sessions_ending_on_different_days(spark, tmp_path):
    job = TradingSessions(spark, str(tmp_path))
    times = ("2024-01-01 23:00", "2024-01-02 01:00", "2024-01-09 10:00")
    job.process(create_dataframe(spark, [bar("A", time) for time in times]), 0)
    unaffected_folders = job.sessions.version().folders["2024-01-09"]
    for _ in range(2):
        job.process(create_dataframe(spark, [bar("A", "2024-01-02 00:00")]), 1)
    assert collect_sorted_tuples(
        job.result(), "session_start", "session_end", "bar_count"
    ) == [
        (to_datetime(times[0]), to_datetime(times[1]), 3),
        (to_datetime(times[2]), to_datetime(times[2]), 1),
    ]
    assert job.sessions.version().folders["2024-01-09"] == unaffected_folders


@pytest.mark.parametrize(
    "kind",
    [UniqueBars, DailyMart, SlidingActivity, TradingSessions, KeyedUpsert, StoreMatch],
)
def test_late_bar_does_not_shuffle_or_rewrite_entire_date_partition(
    spark, tmp_path, kind
):
    def create_batch(bars: list):
        df = create_dataframe(spark, bars)
        return union_stores(df, df) if kind is StoreMatch else df

    day_bars = [
        bar(f"S{n}", f"2024-01-02 1{hour}:00")
        for n in range(2_000)
        for hour in range(2)
    ]
    late_bars = [bar("S7", "2024-01-02 10:00", close=11, arrival=len(day_bars) + 1)]
    job = kind(spark, str(tmp_path / "job"))
    single_batch_job = kind(spark, str(tmp_path / "at once"))
    job.process(create_batch(day_bars), 0)
    with rows_moved(spark) as metrics:
        job.process(create_batch(late_bars), 1)
    assert 0 < metrics.shuffled < 100 and 0 < metrics.written < 20
    single_batch_job.process(create_batch(day_bars + late_bars), 0)
    assert_tables_equal(job.result(), single_batch_job.result())


def landed(spark, folder, bars: list):
    return read_table(spark, write_tables(folder, time_series=bars), "time_series")


def test_store_match_skips_key_lookup_for_new_date_partition(spark, tmp_path):
    day_bars = [bar(f"S{n}", "2024-01-02 10:00") for n in range(1_000)]
    job = StoreMatch(spark, str(tmp_path / "job"))
    batch_df = landed(spark, tmp_path / "day", day_bars)
    with rows_moved(spark) as metrics:
        job.process(union_stores(batch_df, batch_df), 0)
    # Each store is read to build its log; then both logs and the matched pairs are read twice.
    assert 0 < metrics.read <= 8 * len(day_bars)
    assert job.result().filter("same_values").count() == len(day_bars)


def test_store_match_preserves_existing_match_on_key_slot_collision(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("barloom.operators.pruning.KEY_SLOTS", 1)
    job = StoreMatch(spark, str(tmp_path))
    matched_bar = bar("A", "2024-01-02 10:00", arrival=1)
    pending_bar = bar("A", "2024-01-03", arrival=2)
    colliding_bar = bar("B", "2024-01-02 11:00", arrival=3)
    unmatched_bar = bar("C", "2024-01-04", arrival=4)
    batches = [
        ([matched_bar], [matched_bar, pending_bar]),
        ([colliding_bar, pending_bar], [unmatched_bar]),
    ]
    for batch_id, (first_store, second_store) in enumerate(batches):
        job.process(
            union_stores(
                create_dataframe(spark, first_store),
                create_dataframe(spark, second_store),
            ),
            batch_id,
        )
    actual = collect_sorted_tuples(
        job.result(), "second_arrival_id", "first_arrival_id"
    )
    assert actual == [(1, 1), (2, 2), (4, None)]


def test_store_match_handles_hot_key_from_redelivered_bar(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(HotKeys, "find", partial(HotKeys.find, rows_per_task=5))
    start = to_datetime("1969-12-31 21:00")
    first_store = [
        bar("A", start, loaded=start + timedelta(minutes=5 * n)) for n in range(72)
    ]
    second_store = [
        bar("A", start, loaded=start + timedelta(minutes=20 * n)) for n in range(-6, 24)
    ]
    data_dir = write_tables(
        tmp_path, time_series=first_store, time_series_s3=second_store
    )
    assert_matches_sql(spark, "stream_store_match", data_dir)


def test_store_match_handles_empty_batches_nulls_and_duplicate_ids(spark, tmp_path):
    time = "2024-01-02 10:00"
    job = StoreMatch(spark, str(tmp_path))
    null_value_bar = bar("A", time, None, None, arrival=1)
    first_store = [
        null_value_bar,
        null_value_bar,
        bar("B", time, arrival=2, loaded=None),
        bar(None, time),
        bar("A", None),
    ]
    # Synthetic case: rows that share an arrival ID but are not exact duplicates.
    second_store = [
        *first_store,
        bar("C", time, arrival=1),
        *(bar("D", time, n, arrival=9) for n in (1, 2)),
    ]
    for batch_id, stores in enumerate(
        [([], []), (first_store, second_store), ([], []), (first_store, [])]
    ):
        job.process(
            union_stores(*(create_dataframe(spark, rows) for rows in stores)), batch_id
        )
        actual = collect_sorted_tuples(
            job.result(), "second_arrival_id", "first_arrival_id", "same_values"
        )
        assert actual == (
            [(1, 1, True), (2, None, None), *[(9, None, None)] * 2] if batch_id else []
        )


def test_sliding_activity_counts_batch_once(spark, tmp_path):
    day_bars = [bar(f"S{n}", "2024-01-02 10:00") for n in range(1_000)]
    job = SlidingActivity(spark, str(tmp_path / "job"))
    batch_df = landed(
        spark, tmp_path / "day", [*day_bars, bar(None, "2024-01-02 10:00")]
    )
    with rows_moved(spark) as metrics:
        job.process(batch_df, 0)
    # One scan each for the quarantine, the count, the deduplicated bars and the windows.
    assert 0 < metrics.read <= 4 * batch_df.count()
    assert job.result().count() == 4 * len(day_bars)


def test_sliding_activity_handles_empty_batches_nulls_and_duplicates(spark, tmp_path):
    job = SlidingActivity(spark, str(tmp_path))
    null_key_rows = [bar(None, "2024-01-02"), bar("A", None)]
    null_value_bar = bar("A", "2024-01-02 00:20", None, None, arrival=1)
    later_bar = bar("A", "2024-01-02 00:50", 7, 3, arrival=2)
    for batch_id, rows in enumerate(
        [
            [],
            null_key_rows,
            [null_value_bar, null_value_bar],
            [null_value_bar],
            [null_value_bar, later_bar],
        ]
    ):
        job.process(create_dataframe(spark, rows), batch_id)
    assert collect_sorted_tuples(
        job.result(), "window_start", "bar_count", "total_volume", "high_close"
    ) == [
        (to_datetime("2024-01-01 23:30"), 1, None, None),
        (to_datetime("2024-01-01 23:45"), 1, None, None),
        (to_datetime("2024-01-02 00:00"), 2, 3, 7),
        (to_datetime("2024-01-02 00:15"), 2, 3, 7),
        (to_datetime("2024-01-02 00:30"), 1, 3, 7),
        (to_datetime("2024-01-02 00:45"), 1, 3, 7),
    ]
    assert job.table("quarantine").read().count() == len(null_key_rows)


def test_frequently_updated_partition_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("barloom.sinks.table.MAX_FOLDERS", 2)
    job = KeyedUpsert(spark, str(tmp_path))
    folder_counts = []
    for batch_id, symbol in enumerate("ABAA"):
        job.process(
            create_dataframe(spark, [bar(symbol, "2024-01-02", arrival=batch_id + 1)]),
            batch_id,
        )
        folder_counts.append(len(job.bars.version().folders["2024-01-02"]))
    assert folder_counts == [1, 2, 1, 2]
    reopened_table = StoredTable(spark, job.bars.path)
    assert collect_sorted_tuples(reopened_table.read(), "symbol", "arrival_id") == [
        ("A", 4),
        ("B", 2),
    ]
    with pytest.raises(ValueError, match="has the key"):
        reopened_table.append(reopened_table.read())


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    table_dir = tmp_path / "time_series.parquet"
    table_dir.mkdir()
    assert (
        JOBS["stream_latest_quote"](spark, str(tmp_path), str(tmp_path / "job")).count()
        == 0
    )
    pq.write_table(
        to_arrow("time_series", [bar("A", "2024-01-02")]), table_dir / "0.parquet"
    )
    assert (
        JOBS["stream_latest_quote"](spark, str(tmp_path), str(tmp_path / "job")).count()
        == 1
    )


def test_mart_updates_incrementally_from_raw_csv_folder(spark, tmp_path):
    raw_folder = RawFolder(spark, str(tmp_path / "raw"))
    job_dir = str(tmp_path / "job")
    first_load = [
        bar("A", "2024-01-02 10:00", volume=1),
        bar("A", "2024-01-03 10:00", volume=2),
    ]
    second_load = [
        first_load[0],
        bar("A", "2024-01-02 09:00", volume=4),
        bar("A", None),
    ]
    for name, rows in (("first", first_load), ("second", second_load)):
        raw_folder.add_snapshot(create_dataframe(spark, rows), name)
        mart_df = follow_raw_folder(spark, raw_folder.path, job_dir)
    assert collect_sorted_tuples(mart_df, "date", "total_volume") == [
        ("2024-01-02", 5),
        ("2024-01-03", 2),
    ]
    quarantine_df = StoredTable(spark, f"{job_dir}/typed").read(["quarantine"])
    assert collect_sorted_tuples(quarantine_df, "reason") == [("bad_time",)]


def test_stream_processes_backlog_in_batches_and_does_not_skip_old_files(
    spark, tmp_path
):
    table_dir = tmp_path / "time_series.parquet"
    job_dir = str(tmp_path / "job")
    table_dir.mkdir()

    def write_input_file(symbol: str):
        pq.write_table(
            to_arrow("time_series", [bar(symbol, "2024-01-02")]), table_dir / symbol
        )

    write_input_file("A")
    write_input_file("B")
    with session_settings(spark, {FILES_PER_BATCH_SETTING: "1"}):
        JOBS["stream_latest_quote"](spark, str(tmp_path), job_dir)
    assert StoredTable(spark, f"{job_dir}/board").version().number == 2
    write_input_file("RESTORED")
    os.utime(table_dir / "RESTORED", (1e9, 1e9))
    assert JOBS["stream_latest_quote"](spark, str(tmp_path), job_dir).count() == 3
