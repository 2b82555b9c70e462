"""Test that task count, not task size, grows with input, even with few shuffle partitions set."""

from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest

from barloom.analytics import intraday
from barloom.analytics.sql import INTRADAY_RATIOS
from barloom.operators.dedup import get_priced_bars
from barloom.operators.segments import SegmentPlan
from barloom.sources.tables import read_table
from barloom.streaming.unique_bars import SlidingActivity
from tests.support import (
    JOBS,
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_tables_equal,
    bar,
    get_max_task_shuffle_rows,
    rows_moved,
    run_sql,
    session_settings,
    collect_sorted_tuples,
    write_tables,
)

ROWS_PER_TASK = 2_000
START = datetime(2024, 1, 2, 20)


def history(symbol: str, count: int, interval: timedelta) -> list[dict]:
    return [
        bar(symbol, START + n * interval, 10 + n * 7 % 13, n % 5) for n in range(count)
    ]


@pytest.fixture(scope="module", params=["broad", "dense"])
def market(spark, request, tmp_path_factory) -> str:
    """Write many series spanning midnight; "dense" adds two-second bars and many duplicates."""
    rows = [
        row for n in range(400) for row in history(f"S{n}", 30, timedelta(minutes=15))
    ]
    if request.param == "dense":
        rows += history("BUSY", 34_000, timedelta(seconds=2))
        rows += [bar("BUSY", START + timedelta(hours=1), 9)] * 6_000
    return write_tables(tmp_path_factory.mktemp("market"), time_series=rows)


@contextmanager
def small_tasks(spark, among=lambda stage: True):
    """Assert that shuffle rows per task stay below 1.5 * ROWS_PER_TASK in the selected stages."""
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.barloom.rowsPerTask": str(ROWS_PER_TASK),
    }
    with session_settings(spark, settings), rows_moved(spark) as metrics:
        yield
    assert (
        0
        < get_max_task_shuffle_rows(spark, list(filter(among, metrics.stages)))
        < 1.5 * ROWS_PER_TASK
    )


def test_running_vwap(spark, market):
    with small_tasks(spark):
        assert_matches_sql(spark, "running_vwap", market)


def test_return_tails(spark, market):
    with small_tasks(spark):
        actual = collect_sorted_tuples(
            JOBS["approx_return_tails"](spark, market), "trade_date", "move_count"
        )
    count_sql = (
        f"SELECT trade_date, count(*) FROM ({INTRADAY_RATIOS}) GROUP BY 1 ORDER BY 1"
    )
    assert actual == [
        tuple(row.values()) for row in run_sql(count_sql, market).to_pylist()
    ]


def test_sliding_activity(spark, market, tmp_path):
    job = SlidingActivity(spark, str(tmp_path))
    with small_tasks(spark, among=lambda stage: not stage.outputRecords()):
        job.process(read_table(spark, market, "time_series"), 0)
    assert_tables_equal(
        job.result(), run_sql(SQL_STATEMENTS["stream_sliding_activity"], market)
    )


def test_realized_volatility(spark, market):
    with small_tasks(spark):
        assert_matches_sql(spark, "realized_volatility", market)


def test_max_drawdown(spark, market):
    with small_tasks(spark):
        assert_matches_sql(spark, "max_drawdown", market)


def test_resample_bars(spark, market):
    with small_tasks(spark):
        assert_matches_sql(spark, "resample_bars", market)


def test_resampling_shuffles_each_row_once(spark, market):
    with rows_moved(spark) as metrics:
        JOBS["resample_bars"](spark, market)
    assert 0 < metrics.shuffled < 1.2 * read_table(spark, market, "time_series").count()


def test_resampling_does_not_split_long_history_when_another_symbol_is_dense(
    spark, tmp_path
):
    rows = history("OLD", 34_000, timedelta(minutes=15))
    rows += history("BUSY", 6_000, timedelta(seconds=2))
    with rows_moved(spark) as metrics:
        assert_matches_sql(
            spark, "resample_bars", write_tables(tmp_path, time_series=rows)
        )
    assert 0 < metrics.shuffled < 1.2 * len(rows)


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory) -> str:
    """Write skewed data: one dense symbol-day and far more small ones than fit in one task."""
    rows = [
        row for n in range(8_000) for row in history(f"S{n}", 3, timedelta(minutes=15))
    ]
    rows += history("BUSY", 6_000, timedelta(seconds=2))
    return write_tables(tmp_path_factory.mktemp("lopsided"), time_series=rows)


def load_segmented_bars(spark, data_dir, **limits):
    df = read_table(spark, data_dir, "time_series")
    with session_settings(spark, {"spark.barloom.rowsPerTask": str(ROWS_PER_TASK)}):
        segment_plan = SegmentPlan.plan(df, size=ROWS_PER_TASK, **limits)
    assert segment_plan.has_dense_days
    return get_priced_bars(segment_plan.gather(df)), segment_plan


@pytest.mark.parametrize(
    "limits", [{}, {"max_listed": 0}], ids=["one is cut", "all are cut"]
)
def test_return_tails_with_skewed_data(spark, lopsided, limits):
    bars_df, segment_plan = load_segmented_bars(spark, lopsided, **limits)
    with small_tasks(spark):
        actual = intraday.return_tails(bars_df, segment_plan).toArrow()
    quantile_exprs = ", ".join(
        f"quantile_disc(ratio - 1, {q}) AS {alias}"
        for alias, q in intraday.TAIL_QUANTILES.items()
    )
    exact_sql = f"SELECT trade_date, count(*) AS move_count, {quantile_exprs} FROM ({INTRADAY_RATIOS})"
    assert_tables_equal(actual, run_sql(f"{exact_sql} GROUP BY 1", lopsided))


@pytest.mark.parametrize("figure", [intraday.return_tails, intraday.running_vwap])
def test_sparse_days_are_shuffled_once_with_skewed_data(spark, lopsided, figure):
    bars_df, segment_plan = load_segmented_bars(spark, lopsided)
    with rows_moved(spark) as metrics:
        figure(bars_df, segment_plan).toArrow()
    assert metrics.shuffled < 1.5 * bars_df.count()


@pytest.mark.parametrize(
    "limits", [{}, {"max_listed": 0}], ids=["one is cut", "all are cut"]
)
def test_realized_volatility_with_skewed_data(spark, lopsided, limits):
    bars_df, segment_plan = load_segmented_bars(spark, lopsided, **limits)
    with small_tasks(spark):
        actual = intraday.realized_volatility(bars_df, segment_plan).toArrow()
    assert_tables_equal(
        actual, run_sql(SQL_STATEMENTS["realized_volatility"], lopsided)
    )
