"""Test the output, idempotency and failure recovery of jobs that write data."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barloom import files
from barloom.operators.dedup import latest_bars
from barloom.operators.summary import daily_mart
from barloom.plans import (
    archive,
    ingest,
    keyed_table,
    mart_refresh,
    nightly,
    operations,
    publish,
)
from barloom.plans.warehouse import Warehouse
from barloom.quality import validation
from barloom.schema import BAR_COLUMNS, CSV_HEADER, REPLY_HEADER
from barloom.sinks.lake import Lake
from barloom.sinks.raw import RawFolder
from barloom.sinks.search import Connector, SearchIndex, to_documents
from barloom.sinks.table import StoredTable
from barloom.sources.settings import InvalidSettings, Settings
from barloom.sources.tables import read_table
from tests.support import (
    JOBS,
    NO_COALESCE_CONF,
    Stopped,
    assert_matches_sql,
    assert_tables_equal,
    bar,
    create_dataframe,
    read_rows,
    session_settings,
    inject_failure,
    collect_sorted_tuples,
    write_tables,
)

SETTINGS = Settings(15, "hdfs", "INTRADAY")
RUN_TIME = datetime(2024, 1, 3, 2, 0, 5)
GOLD_PATH = "gold/2024_01_03__02_00_05.parquet"

ROWS = [
    bar("A", "2024-01-01 10:00", 10, 1),
    bar("A", "2024-01-02 10:00", 11, 2),
    bar("B", "2024-01-02 10:00", 20, 4),
    bar(None, "2024-01-02 10:00"),
]

# Mock API responses with deliberately malformed lines.
INTRADAY_TEXT = "\r\n".join(
    [
        REPLY_HEADER,
        "2024-01-03 00:00:00,1,1,1,1,1",
        "2024-01-02 11:00:00,12,12,12,12,8",
        "2024-01-02 10:30:00,12,,12,12,lots",
        "2024-01-02 10:00:00,11,11,11,11,2",
        "cut,off",
    ]
)
API_RESPONSES = [
    (1, "A", None, RUN_TIME, INTRADAY_TEXT),
    (1, "A", None, RUN_TIME, INTRADAY_TEXT),
    (2, "A", "Monthly", RUN_TIME, f"{REPLY_HEADER}\n2023-12-29,1,1,1,1,999\n"),
    (3, "UNWATCHED", None, RUN_TIME, INTRADAY_TEXT),
]


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.under(spark, str(tmp_path))


@pytest.fixture(scope="module")
def rows(spark):
    return create_dataframe(spark, ROWS)


@pytest.fixture(scope="module")
def replies(spark):
    return create_dataframe(spark, API_RESPONSES, "provider_replies")


@pytest.fixture(scope="module")
def lists(spark):
    return create_dataframe(spark, [(1, "A,B,A")], "watchlists")


def landed(directory: str | Path) -> list[str]:
    lines_per_file = [
        path.read_text().splitlines() for path in Path(directory).rglob("*.csv")
    ]
    assert all(lines[0] == CSV_HEADER for lines in lines_per_file)
    return sorted(line for lines in lines_per_file for line in lines[1:])


def test_ingest_writes_each_response_once_across_failure_and_reruns(
    spark, lake, replies, lists
):
    with inject_failure(RawFolder, "_write_csv"), pytest.raises(Stopped):
        ingest.ingest(replies, lists, SETTINGS, lake)
    all_responses = create_dataframe(
        spark,
        [*API_RESPONSES, (4, "B", "daily", RUN_TIME, INTRADAY_TEXT)],
        "provider_replies",
    )
    journal = ingest.ingest(all_responses, lists, SETTINGS, lake).journal.compact()
    assert {len(folders) for folders in journal.version().folders.values()} == {1}
    landing = ingest.ingest(all_responses, lists, SETTINGS, lake)

    previous_day_lines = [
        line for line in INTRADAY_TEXT.splitlines() if line.startswith("2024-01-02")
    ]
    expected = sorted(
        f"{line},{symbol}" for line in previous_day_lines for symbol in "AB"
    )
    assert landed(f"{lake.first_store}/bronze/intraday") == expected
    assert [
        line
        for (line,) in collect_sorted_tuples(
            landing.landed_lines("intraday"), "landed_line"
        )
    ] == expected
    quarantined = collect_sorted_tuples(landing.quarantined_lines(), "reply_id", "line")
    assert quarantined == [(1, "cut,off"), (4, "cut,off")]


def test_ingest_uses_configured_load_mode_and_storage(lake, replies, lists, tmp_path):
    ingest.ingest(
        replies,
        lists,
        replace(SETTINGS, load_mode="MONTHLY", object_storage="s3"),
        lake,
    )
    expected = ["2023-12-29,1,1,1,1,999,A"]
    assert landed(f"{lake.second_store}/bronze/monthly") == landed(tmp_path) == expected


def test_ingests_responses_from_files(spark, tmp_path):
    partition_dir = tmp_path / "replies" / "mode=intraday" / "symbol=007"
    partition_dir.mkdir(parents=True)
    (partition_dir / "1704247205.csv").write_bytes(INTRADAY_TEXT.encode())
    data_dir = write_tables(tmp_path / "tables", watchlists=[(1, "007")])
    paths = [str(tmp_path / name) for name in ("lake", "replies")]
    run_summaries = [
        collect_sorted_tuples(operations.land_replies(spark, data_dir, *paths))
        for _ in range(2)
    ]
    assert [[row[1:] for row in summary] for summary in run_summaries] == [
        [("007", "intraday", 3, 1, 1)],
        [],
    ]


def test_long_responses_are_parsed_in_chunks(spark, awkward, monkeypatch):
    monkeypatch.setattr("barloom.sources.replies.LINES_PER_PIECE", 4)
    assert_matches_sql(spark, "ingest_incremental", awkward)


def test_backfill_does_not_duplicate_bars(spark, replies, lists, rows, tmp_path):
    landing = ingest.LandingZone(spark, str(tmp_path))
    assert [
        ingest.backfill(replies, lists, rows, landing).count() for _ in range(2)
    ] == [2, 0]
    assert [line[:16] for line in landed(tmp_path)] == [
        "2024-01-02 11:00",
        "2024-01-03 00:00",
    ]


def test_invalid_settings_fail_job_before_any_write(lake, rows, tmp_path):
    invalid_settings = replace(SETTINGS, object_storage="tape")
    for job in (
        lambda: publish.publish_symbol_mart(rows, invalid_settings, lake, RUN_TIME),
        lambda: publish.publish_daily_mart(rows, invalid_settings, lake),
        lambda: nightly.NightlyRun.begin(lake, invalid_settings, RUN_TIME),
    ):
        with pytest.raises(InvalidSettings):
            job()
    assert not list(tmp_path.iterdir())


def test_gold_matches_index_and_hdfs_rejects_overwrite(spark, lake, rows):
    publish.publish_symbol_mart(rows, SETTINGS, lake, RUN_TIME)
    gold = spark.read.parquet(f"{lake.first_store}/{GOLD_PATH}")
    assert_tables_equal(lake.index("symbol_mart").documents(), to_documents(gold))
    assert collect_sorted_tuples(
        lake.quarantine("hdfs", "symbol_mart").read(), "arrival_id"
    ) == [(4,)]
    with pytest.raises(FileExistsError):
        publish.publish_symbol_mart(rows, SETTINGS, lake, RUN_TIME)


def test_s3_overwrites_gold_snapshot(spark, lake, rows):
    for df in (rows, rows.filter("symbol = 'B'")):
        publish.publish_symbol_mart(
            df, replace(SETTINGS, object_storage="s3"), lake, RUN_TIME
        )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{lake.second_store}/{GOLD_PATH}"), "symbol"
    ) == [("B",)]


def test_search_storage_creates_index_per_run(lake, rows, tmp_path):
    search_settings = replace(SETTINGS, object_storage="elastic_search")
    mart = publish.publish_symbol_mart(rows, search_settings, lake, RUN_TIME)
    for index_name in ("2024_01_03__02_00_05", "symbol_mart"):
        assert_tables_equal(lake.index(index_name).documents(), to_documents(mart))
    assert mart.count() == 2 and not list(tmp_path.rglob("gold"))


@pytest.mark.parametrize("storage", ["hdfs", "s3"])
def test_counting_published_mart_rows_is_read_only(spark, lake, tmp_path, storage):
    setting_changes = [(1, "interval_minutes", "5"), (2, "object_storage", storage)]
    data_dir = write_tables(
        tmp_path / "tables", time_series=ROWS, app_settings=setting_changes
    )
    JOBS["daily_mart_publish"](spark, data_dir, str(tmp_path))
    write_tables(tmp_path / "tables", app_settings=setting_changes)
    written_paths = set(tmp_path.rglob("*"))

    counts = JOBS["mart_rows_per_date"](spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(counts) == [("2024-01-01", 1), ("2024-01-02", 2)]
    assert set(tmp_path.rglob("*")) == written_paths
    first_day = publish.get_daily_mart_table(lake, storage).read(["2024-01-01"])
    assert collect_sorted_tuples(first_day, "max_close_time_interval") == [
        ("2024-01-01 09:55:00 - 10:05:00",)
    ]


def test_republishing_daily_mart_keeps_one_row_per_symbol_and_date(spark, lake, rows):
    publish.publish_daily_mart(rows, SETTINGS, lake)
    connector_path = f"{lake.search_store}/service"
    mirrored_lake = replace(
        lake, connector=Connector("parquet", {"path": connector_path})
    )
    mart = publish.publish_daily_mart(rows, SETTINGS, mirrored_lake)
    assert mart.count() == 3
    assert publish.get_daily_mart_table(lake, "hdfs").read(["2024-01-02"]).count() == 2
    assert_tables_equal(lake.index("daily_mart").documents(), to_documents(mart))
    assert_tables_equal(spark.read.parquet(connector_path), to_documents(mart))


def test_rerunning_older_export_does_not_overwrite_newer_export(lake, rows):
    index = lake.index("runs")
    mart = daily_mart(latest_bars(rows))
    for run_no, df in ((1, mart), (2, mart.filter("symbol = 'B'")), (1, mart)):
        index.export(df.withColumn("run_no", F.lit(run_no)))
    assert collect_sorted_tuples(index.documents(), "symbol", "run_no") == [
        ("A", 1),
        ("A", 1),
        ("B", 2),
    ]


def test_nightly_run_is_idempotent_across_stage_failures(
    spark, lake, replies, lists, rows
):
    def run_nightly():
        return nightly.NightlyRun.begin(lake, SETTINGS, RUN_TIME).run(
            replies, lists, lambda _: rows
        )

    store = Path(lake.first_store)
    for failure_point in (
        (Lake, "quarantine"),
        (Lake, "write_snapshot"),
        (SearchIndex, "export"),
    ):
        with inject_failure(*failure_point), pytest.raises(Stopped):
            run_nightly()
        assert not list(store.rglob("success.json"))
    result = collect_sorted_tuples(run_nightly(), "symbol", "new_bars", "total_volume")
    written_paths = set(store.parent.rglob("*"))

    assert result == [("A", 1, 11), ("B", 0, 4)]
    assert (
        collect_sorted_tuples(run_nightly(), "symbol", "new_bars", "total_volume")
        == result
    )
    assert set(store.parent.rglob("*")) == written_paths and list(
        store.rglob("success.json")
    )
    assert [len(landed(store / "bronze" / route)) for route in ingest.ROUTES] == [3, 1]
    quarantined = (
        ingest.LandingZone(spark, lake.first_store)
        .typed("intraday")
        .read(["quarantine"])
    )
    assert collect_sorted_tuples(quarantined, "reason") == [("bad_volume",)]
    gold = spark.read.parquet(str(store / GOLD_PATH))
    assert len(gold.columns) == 9
    assert_tables_equal(lake.index("symbol_mart").documents(), to_documents(gold))


def test_upsert_is_atomic_and_rerun_leaves_bars_unchanged(spark, rows, tmp_path):
    root = str(tmp_path)
    table = keyed_table.build(rows, root)
    original_rows = collect_sorted_tuples(table.read(), *BAR_COLUMNS)
    unaffected_dirs = table.version().folders["2024-01-01"]
    batch = create_dataframe(spark, [bar("B", "2024-01-02 10:00", 21), bar("C", None)])
    with inject_failure(files, "create_text", when="/bars/"), pytest.raises(Stopped):
        keyed_table.upsert_batch(batch, root)
    assert collect_sorted_tuples(table.read(), *BAR_COLUMNS) == original_rows

    first, second = (keyed_table.upsert_batch(batch, root) for _ in range(2))
    assert (
        collect_sorted_tuples(first, *BAR_COLUMNS)
        == collect_sorted_tuples(second, *BAR_COLUMNS)
        != original_rows
    )
    assert collect_sorted_tuples(second, "outcome") == [
        ("unchanged",),
        ("untouched",),
        ("untouched",),
    ]
    assert table.version().folders["2024-01-01"] == unaffected_dirs
    assert keyed_table.quarantine(spark, root).read().count() == 2
    assert len(table.superseded_folders()) == 2
    assert keyed_table.build(batch, root).parts() == ["2024-01-02"]


def test_keyed_table_files_are_sorted_by_time_and_symbol(spark, awkward, tmp_path):
    recent_bars = read_table(spark, awkward, "time_series").filter(
        "bar_time >= '2024-03-13'"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        keyed_table.build(recent_bars, str(tmp_path))
    paths = sorted((tmp_path / "bars").rglob("*.parquet"))
    keys = [
        (row["bar_time"], row["symbol"]) for path in paths for row in read_rows(path)
    ]
    assert len(paths) > 4 and keys == sorted(keys)


def test_refresh_matches_full_rebuild_and_skips_unaffected_partitions(
    spark, rows, tmp_path
):
    table = mart_refresh.rebuild(rows, str(tmp_path))
    unaffected_dirs = table.version().folders["2024-01-01"]
    correction = bar("A", "2024-01-02 10:00", 9, arrival=7)
    new_bar = bar("C", "2024-01-04")
    delta = create_dataframe(spark, [correction, {**new_bar, "arrival_id": 8}])
    for _ in range(2):
        refreshed = mart_refresh.refresh(rows, delta, str(tmp_path))
        assert collect_sorted_tuples(refreshed, "symbol", "is_new") == [
            ("A", False),
            ("C", True),
        ]
        assert_tables_equal(
            table.read(), daily_mart(latest_bars(rows.unionByName(delta)))
        )
    assert table.version().folders["2024-01-01"] == unaffected_dirs


def test_archive_writes_one_file_per_small_partition(spark, rows, tmp_path):
    archive.consolidate(rows.repartition(4), rows, str(tmp_path))
    partitions = sorted(
        path.parent.name for path in (tmp_path / "bars").rglob("*.parquet")
    )
    assert partitions == ["day=2024-01-01", "day=2024-01-02"]
    assert StoredTable(spark, f"{tmp_path}/quarantine").read().count() == 2


def test_every_record_is_either_clean_or_quarantined(rows, tmp_path):
    table = validation.validate(rows.unionByName(rows), str(tmp_path))
    assert collect_sorted_tuples(table.read([validation.CLEAN]), "arrival_id") == [
        (1,),
        (2,),
        (3,),
    ]
    quarantined = table.read([validation.QUARANTINE])
    assert collect_sorted_tuples(
        quarantined, "arrival_id", "volume", "broken_rules"
    ) == [(4, 100, ["null_key"])]


def test_warehouse_setup_and_cutover_are_idempotent(spark, rows, tmp_path):
    root = str(tmp_path / "it's here")
    first = RawFolder(spark, f"{root}/first")
    second = RawFolder(spark, f"{root}/second")
    first.add_snapshot(rows, "one")
    second.add_snapshot(rows.limit(1), "one")
    warehouse = Warehouse(spark, "twice", root)
    for _ in range(2):
        initial_settings = collect_sorted_tuples(
            operations.create_warehouse(spark, "twice", root, first.path)
        )
        assert warehouse.bars().count() == 4
    assert {("interval_minutes", "15"), ("object_storage", "hdfs")} < {
        row[1:] for row in initial_settings
    }

    first.add_snapshot(rows.withColumn("volume", F.lit(4)), "two")
    assert warehouse.bars().count() == 7
    for _ in range(2):
        updated_settings = collect_sorted_tuples(
            operations.switch_warehouse(spark, "twice", root, second.path)
        )
        assert updated_settings == [
            *initial_settings,
            (len(initial_settings) + 1, "object_storage", "s3"),
        ]
        assert warehouse.bars().count() == 1
    assert len(landed(first.path)) == 8

    operations.change_setting(spark, "twice", root, "interval_minutes", "5")
    mart = operations.publish_from_warehouse(spark, "twice", root, RUN_TIME)
    assert collect_sorted_tuples(mart, "max_close_time_interval") == [
        ("2024-01-01 09:55:00 - 10:05:00",)
    ]
    assert Path(root, "second_store", GOLD_PATH).is_dir()


def test_warehouse_does_not_drop_managed_table(spark, tmp_path):
    spark.sql(f"CREATE DATABASE owned LOCATION '{tmp_path}'")
    spark.range(3).write.saveAsTable("owned.first_store_text")
    with pytest.raises(ValueError, match="not an external table"):
        Warehouse(spark, "owned", str(tmp_path)).initialise(str(tmp_path / "raw"))
    assert spark.table("owned.first_store_text").count() == 3
