"""Test that raw layer readers return consistent results and CSV files preserve load order."""

import json
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pytest

from barloom.operators.dedup import deduplicate_bars
from barloom.operators.summary import daily_mart, symbol_mart
from barloom.plans import extract, ingest, operations, replay
from barloom.plans.warehouse import Warehouse
from barloom.schema import BAR_COLUMNS, CSV_HEADER, REPLY_HEADER
from barloom.sinks.lake import Lake
from barloom.sinks.search import SearchIndex, to_documents
from barloom.sinks.settings_table import DatabaseSettings
from barloom.sinks.table import StoredTable
from barloom.sources.tables import read_table
from tests.support import (
    JOBS,
    Stopped,
    assert_tables_equal,
    bar,
    read_rows,
    session_settings,
    inject_failure,
    collect_sorted_tuples,
    write_tables,
)

FETCH_TIME = datetime(2024, 1, 3, 2)
WATCHLISTS = [(1, "A")]


def make_api_response(
    reply_id: int, fetched_at: datetime, *volumes: int, bars: int = 1
) -> tuple:
    """Build a mock API response with the previous day's first bars, repeated for each volume."""
    start = (fetched_at - timedelta(days=1)).replace(hour=9)
    lines = [
        f"{start + timedelta(minutes=n)},1,1,1,1,{v}"
        for v in volumes
        for n in range(bars)
    ]
    return reply_id, "A", None, fetched_at, "\r\n".join([REPLY_HEADER, *lines])


def read_file_contents(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def rebuild_files(data_dir: str, output_dir: Path) -> str:
    """Rebuild the source files of ``bronze_lines``, inferring line endings from byte offsets."""
    lines_by_file = defaultdict(list)
    for row in read_rows(f"{data_dir}/bronze_lines.parquet"):
        lines_by_file[row["file_name"]].append(
            (row["byte_offset"], row["line_text"].encode())
        )
    output_dir.mkdir()
    for name, lines in lines_by_file.items():
        lines.sort()
        eol_sizes = [
            next_offset - offset - len(line)
            for (offset, line), (next_offset, _) in pairwise(lines)
        ]
        terminated_lines = (
            line + b"\r\n"[-size:]
            for (_, line), size in zip(lines, [*eol_sizes, max([1, *eol_sizes])])
        )
        (output_dir / name).write_bytes(b"".join(terminated_lines))
    return str(output_dir)


def test_view_stream_and_batch_match_typed_scan(spark, mixed, tmp_path):
    raw_dir = rebuild_files(mixed, tmp_path / "raw")
    typed = JOBS["bronze_typed_scan"](spark, mixed)
    rejects = JOBS["bronze_rejects"](spark, mixed)
    bars = deduplicate_bars(typed.filter("NOT is_monthly"))
    monthly = typed.filter("is_monthly")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        warehouse = Warehouse(spark, "landed", str(tmp_path / "house")).initialise(
            raw_dir
        )
        assert_tables_equal(warehouse.bars(), bars)
        stream_mart = operations.follow_raw_folder(
            spark, raw_dir, str(tmp_path / "stream")
        )
    assert_tables_equal(stream_mart, daily_mart(bars))
    batch_mart = operations.publish_raw_folder(
        spark, raw_dir, str(tmp_path / "batch"), FETCH_TIME
    )
    assert_tables_equal(batch_mart, symbol_mart(bars))

    view_rejects = spark.table("landed.first_store_lines").filter("kind = 'quarantine'")
    assert_tables_equal(
        view_rejects.select("file_name", "line_text", "reason"),
        rejects.drop("byte_offset"),
    )
    for job in ("stream", "batch"):
        table = StoredTable(spark, f"{tmp_path}/{job}/typed")
        assert_tables_equal(
            table.read(["quarantine"]).select(*rejects.columns), rejects
        )
        assert_tables_equal(
            table.read(["monthly"]).select(*BAR_COLUMNS), monthly.select(*BAR_COLUMNS)
        )


@pytest.mark.parametrize("ending", ["\r\n", "\n", "\r"], ids=["CRLF", "LF", "CR"])
def test_publishes_mart_from_csv_with_utc_offsets_and_malformed_lines(
    spark, tmp_path, ending
):
    # Synthetic data; these two lines are deliberately malformed.
    malformed = [
        '2024-03-22 09:00:00,1,1,1,1,2,"CR',
        "2024-03-22 09:15:00,1,1,1,1,16,700,E",
    ]
    lines = [
        "\ufeff" + CSV_HEADER,
        "2024-03-22T06:30:00.000+00:00,200,1,1,201,1,CR",
        *malformed,
        "2024-03-22 09:30:00,200.0,1,1,201,1,CR",
        '2024-03-22T22:00:00.000+01:00,1,1,1,"199.99",4,"CR"',
        "2024-03-22 12:00:00,1,1,1,150,8,CR",
        "2024-02-29,1,1,1,1,32,CR",
    ]
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "1_CR.csv").write_bytes(ending.join(lines).encode())
    mart = operations.publish_raw_folder(
        spark, str(tmp_path / "raw"), str(tmp_path), FETCH_TIME
    )
    rates = map(Decimal, ("200", "199.99", "0"))
    peaks = ("11:45:00 - 12:15:00", "09:15:00 - 09:45:00", "11:45:00 - 12:15:00")
    assert collect_sorted_tuples(mart) == [
        ("CR", 13, *rates, "2024-03-23", *[f"2024-03-22 {p}" for p in peaks])
    ]
    quarantined = StoredTable(spark, f"{tmp_path}/typed").read(["quarantine"])
    assert collect_sorted_tuples(quarantined, "file_name", "line_text") == [
        ("1_CR.csv", line) for line in malformed
    ]
    index = Lake.under(spark, str(tmp_path)).index("symbol_mart")
    assert_tables_equal(index.documents(), to_documents(mart))


def test_import_applies_latest_correction_and_preserves_ids(spark, tmp_path):
    fetch_times = [FETCH_TIME + timedelta(hours=n) for n in range(3)]
    responses = [
        make_api_response(9, fetch_times[0], 1, bars=20),
        make_api_response(3, fetch_times[1], 1, 2, bars=20),
    ]
    root = str(tmp_path / "the lake")
    import_dir = str(tmp_path / "imported")

    def ingest_and_import() -> tuple[list, set]:
        data_dir = write_tables(
            tmp_path / "in", provider_replies=responses, watchlists=WATCHLISTS
        )
        operations.land_replies(spark, data_dir, root)
        operations.import_raw_folder(spark, f"{root}/first_store/bronze", import_dir)
        deduplicated = JOBS["keyed_table_build"](spark, import_dir)
        return collect_sorted_tuples(read_table(spark, import_dir, "time_series")), set(
            collect_sorted_tuples(deduplicated, "volume")
        )

    first, volumes = ingest_and_import()
    assert len(first) == 60 and volumes == {(2,)}
    assert [row[-1] for row in first] == [fetch_times[0]] * 20 + [fetch_times[1]] * 40
    responses.append(make_api_response(1, fetch_times[2], 1, bars=20))
    second, volumes = ingest_and_import()
    assert len(second) == 80 and second[:60] == first and volumes == {(1,)}


def test_late_arriving_file_gets_new_ids_and_preserves_existing_ids(spark, tmp_path):
    def load_arrivals(*file_names: str) -> list[tuple]:
        lines = [(name, 9, "2024-01-02 10:00:00,1,1,1,1,1,A") for name in file_names]
        data_dir = write_tables(tmp_path / "in", bronze_lines=lines)
        arrivals = JOBS["bronze_arrivals"](spark, data_dir, str(tmp_path / "job"))
        return collect_sorted_tuples(arrivals, "arrival_id", "loaded_at")

    first = load_arrivals("120_A.csv", "unnamed.csv")
    assert first == [(1, datetime(1970, 1, 1, 0, 2)), (2, datetime(2024, 1, 2, 10))]
    assert load_arrivals("60_A.csv", "120_A.csv") == [
        *first,
        (3, datetime(1970, 1, 1, 0, 1)),
    ]


def test_replay_ignores_ingestion_order_and_matches_full_rebuild(spark, tmp_path):
    later = FETCH_TIME + timedelta(hours=1)
    landing = ingest.LandingZone(spark, f"{tmp_path}/first_store")
    raw = landing.raw_folder("intraday")
    previous_files = {}
    for responses in (
        [make_api_response(1, later, 5, 7, 7)],
        [make_api_response(2, FETCH_TIME, 7, 9), make_api_response(3, FETCH_TIME, "x")],
        [],
    ):
        data_dir = write_tables(
            tmp_path / "in", provider_replies=responses, watchlists=WATCHLISTS
        )
        operations.land_replies(spark, data_dir, str(tmp_path))
        replayed = replay.replay(raw, f"{tmp_path}/keyed").read()
        assert read_file_contents(Path(raw.path)).items() >= previous_files.items()
        previous_files = read_file_contents(Path(raw.path))
    assert collect_sorted_tuples(
        replayed, "volume", "reply_id", "fetched_at", "deliveries"
    ) == [(7, 1, later, 5)]
    assert_tables_equal(replay.replay(raw, f"{tmp_path}/rebuilt").read(), replayed)
    quarantined = StoredTable(spark, f"{tmp_path}/keyed/quarantine").read()
    assert collect_sorted_tuples(quarantined, "reply_id", "reason") == [
        (3, "bad_volume")
    ]


def test_nightly_run_skips_previous_loads_and_respects_warehouse_cutover(
    spark, tmp_path
):
    run_times = [FETCH_TIME + timedelta(days=n) for n in range(3)]
    root = str(tmp_path)

    def run_nightly(run_index: int) -> list[tuple]:
        responses = [make_api_response(run_index, run_times[run_index], 10**run_index)]
        data_dir = write_tables(
            tmp_path / "in", provider_replies=responses, watchlists=WATCHLISTS
        )
        return collect_sorted_tuples(
            operations.run_night(spark, data_dir, root, run_times[run_index]),
            "total_volume",
        )

    assert run_nightly(0) == [(1,)]
    for path in tmp_path.rglob("*.csv"):
        path.write_text('deliberately\ndamaged,"')
    assert run_nightly(1) == [(11,)]

    (tmp_path / "second_store/bronze").mkdir(parents=True)
    operations.create_warehouse(spark, "nights", root, f"{root}/first_store/bronze")
    operations.switch_warehouse(spark, "nights", root, f"{root}/second_store/bronze")
    first_store_files = read_file_contents(tmp_path / "first_store")
    assert run_nightly(2) == [(100,)]
    assert read_file_contents(tmp_path / "first_store") == first_store_files
    assert collect_sorted_tuples(Warehouse(spark, "nights", root).bars(), "volume") == [
        (100,)
    ]


def test_restart_without_run_time_resumes_failed_nightly_run(spark, tmp_path):
    inputs = {
        "provider_replies": [make_api_response(1, FETCH_TIME, 5)],
        "watchlists": WATCHLISTS,
    }
    data_dir = write_tables(tmp_path / "in", **inputs)
    root = tmp_path / "lake"
    with inject_failure(SearchIndex, "export"), pytest.raises(Stopped):
        JOBS["nightly_run"](spark, data_dir, str(root), FETCH_TIME)
    write_tables(tmp_path / "in", **inputs, app_settings=[(1, "object_storage", "s3")])
    assert collect_sorted_tuples(
        JOBS["nightly_run"](spark, data_dir, str(root)), "total_volume"
    ) == [(5,)]
    (gold_path,), (success_marker,) = root.glob("*/gold/*.parquet"), root.rglob(
        "success.json"
    )
    assert json.loads(success_marker.read_text()) == {"published_to": str(gold_path)}


def test_cutover_with_database_settings_is_idempotent(spark, tmp_path):
    responses = [
        make_api_response(1, datetime(2024, 3, 16, 2), 1),
        make_api_response(2, datetime(2024, 3, 17), 2),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        provider_replies=responses,
        watchlists=WATCHLISTS,
        time_series=[bar("A", "2024-01-02", volume=10)],
        time_series_s3=[bar("A", "2024-01-02", volume=20)],
    )
    database = extract.get_session_database(spark)
    root = tmp_path / "lake"
    expected = [("hdfs", "A", 1, 11, "2024-03-15"), ("s3", "A", 1, 22, "2024-03-16")]
    assert (
        collect_sorted_tuples(
            JOBS["store_cutover_run"](spark, data_dir, str(root), url=database.url)
        )
        == expected
    )
    written_files = read_file_contents(root)
    assert (
        collect_sorted_tuples(
            JOBS["store_cutover_run"](spark, data_dir, str(root), url=database.url)
        )
        == expected
    )
    assert (
        read_file_contents(root) == written_files and not (root / "settings").exists()
    )
    assert collect_sorted_tuples(DatabaseSettings(database).changes())[3:] == [
        (4, "object_storage", "s3")
    ]
