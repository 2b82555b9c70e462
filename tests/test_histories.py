"""Tests that time series calculations give the same results regardless of segmentation."""

import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.analytics import (
    clipping,
    drawdown,
    indicators,
    intraday,
    sql,
    swings,
    watchlists,
)
from barloom.functions.series import exponential_average
from barloom.operators.dedup import has_key, get_priced_bars
from barloom.operators.segments import SegmentPlan
from barloom.operators.sql import PRICED_BARS
from barloom.quality import revisions
from barloom.quality.sql import BAR_REVISION_HISTORY
from barloom.sources.tables import read_table
from barloom.streaming import alerts
from barloom.streaming.sql import STREAM_PRICE_ALERTS
from tests.support import (
    assert_tables_equal,
    bar,
    create_dataframe,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def dense(spark, tmp_path_factory) -> str:
    """Write four price series: long with bad ticks, low-volatility, constant and short."""
    rng = random.Random(4)
    start = datetime(2024, 3, 8)
    rows = []
    for symbol, count, sigma in (
        ("HOT", 3_000, 0.004),
        ("QUIET", 900, 0.0008),
        ("FLAT", 90, 0),
    ):
        price = 50.0
        for n in range(count):
            price *= 1 + sigma * rng.gauss(0, 1) * rng.choice((1, 1, 1, 1, 3))
            close = price * 10 if symbol == "HOT" and rng.random() < 0.002 else price
            rows.append(bar(symbol, start + timedelta(minutes=7 * n), close))
    rows += [bar("SHORT", start + timedelta(days=n), 10 + n % 3) for n in range(25)]
    return write_tables(tmp_path_factory.mktemp("dense"), time_series=rows)


def cut(spark, data_dir, segment_size):
    raw_df = read_table(spark, data_dir, "time_series")
    return get_priced_bars(raw_df), SegmentPlan.plan(raw_df, segment_size)


def test_price_bands_across_segments(spark, dense):
    bands_df = indicators.compute_price_bands(*cut(spark, dense, 30))
    assert_tables_equal(bands_df, run_sql(sql.ROLLING_PRICE_BANDS, dense))
    flat_df = bands_df.where("symbol = 'FLAT'")
    assert set(
        collect_sorted_tuples(flat_df, "lower_band", "middle_band", "upper_band")
    ) == {(50.0, 50.0, 50.0)}


def test_exponential_averages_across_segments(spark, dense):
    averages_df = indicators.exponential_averages(*cut(spark, dense, 400))
    assert_tables_equal(averages_df, run_sql(sql.EXPONENTIAL_AVERAGES, dense))


def test_swing_points_across_segments(spark, dense):
    assert_tables_equal(
        swings.swing_points(*cut(spark, dense, 30)), run_sql(sql.SWING_POINTS, dense)
    )


@pytest.mark.parametrize(
    ("figure", "statement"),
    [
        (intraday.running_vwap, sql.RUNNING_VWAP),
        (intraday.realized_volatility, sql.REALIZED_VOLATILITY),
        (intraday.trailing_day_range, sql.TRAILING_DAY_RANGE),
        (drawdown.max_drawdown, sql.MAX_DRAWDOWN),
    ],
    ids=["vwap", "volatility", "trailing range", "drawdown"],
)
def test_metrics_match_sql_when_dense_days_are_split_by_minute(
    spark, awkward, figure, statement
):
    raw_df = read_table(spark, awkward, "time_series")
    segments = SegmentPlan.plan(raw_df, size=100, day_size=10)
    assert segments.has_dense_days
    assert_tables_equal(
        figure(get_priced_bars(raw_df), segments), run_sql(statement, awkward)
    )


def test_alerts_on_dense_days(spark, awkward):
    raw_df = read_table(spark, awkward, "time_series")
    segments = SegmentPlan.plan(raw_df, day_size=10)
    quotes = alerts.get_in_order_quotes(
        raw_df.where(has_key()).where("close_price > 0"), segments
    )
    assert_tables_equal(
        alerts.find_large_price_changes(quotes, 5),
        run_sql(STREAM_PRICE_ALERTS, awkward),
    )


def test_swing_points_across_fixed_size_segments_with_dense_days(spark, dense):
    bars = get_priced_bars(read_table(spark, dense, "time_series"))
    segments = SegmentPlan.plan(bars, size=500, day_size=10)
    assert segments.has_dense_days
    assert_tables_equal(
        swings.swing_points(bars, segments), run_sql(sql.SWING_POINTS, dense)
    )


def compute_expected_clipping(closes: np.ndarray) -> tuple:
    log_returns = np.log(closes[1:] / closes[:-1])
    inliers, iterations = log_returns, 0
    while (
        is_outlier := np.abs(inliers - inliers.mean()) > 4 * inliers.std(ddof=1)
    ).any():
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return (
        len(log_returns),
        len(inliers),
        iterations,
        pytest.approx(inliers.std(ddof=1), rel=1e-9),
    )


@pytest.mark.parametrize(
    ("tables", "size", "cells"),
    [("mixed", 100_000, 0), ("dense", 50, 100_000), ("dense", 500, 40)],
    ids=["whole", "one pass", "several passes"],
)
def test_clipped_volatility_matches_numpy_reference(
    spark, request, tables, size, cells
):
    data_dir = request.getfixturevalue(tables)
    actual = clipping.clipped_volatility(
        *cut(spark, data_dir, size), cells_per_symbol=cells
    )
    bars = run_sql(f"FROM {PRICED_BARS} ORDER BY bar_time", data_dir).to_pandas()
    assert collect_sorted_tuples(actual) == [
        (symbol, *compute_expected_clipping(ticks.to_numpy()))
        for symbol, ticks in bars.groupby("symbol")["ticks"]
        if len(ticks) > 20
    ]


def test_blockwise_watchlist_correlations_match_sql(spark, awkward):
    bars = get_priced_bars(read_table(spark, awkward, "time_series"))
    actual = watchlists.compute_correlations(
        bars, read_table(spark, awkward, "watchlists"), block_size=2
    )
    assert_tables_equal(actual, run_sql(sql.WATCHLIST_CORRELATIONS, awkward))


def test_revision_history_of_single_bar_with_many_redeliveries(spark, tmp_path):
    rng = random.Random(5)
    runs = [[rng.choice((1, 2, None))] * rng.randint(1, 40) for _ in range(60)]
    closes = [close for run in runs for close in run]
    rows = [
        bar(
            "A",
            "1970-01-01",
            close,
            loaded=datetime(2024, 1, 1) + timedelta(hours=index % 500),
        )
        for index, close in enumerate(closes)
    ]
    data_dir = write_tables(tmp_path, time_series=rows)
    history_df = revisions.build_revision_history(
        read_table(spark, data_dir, "time_series")
    )
    assert_tables_equal(history_df, run_sql(BAR_REVISION_HISTORY, data_dir))


def test_max_drawdown_distinguishes_ratios_equal_in_double_precision(spark):
    closes = (99999.9997, 49999.9999, 99999.9999, 50000.0000)
    assert 499_999_999 / 999_999_997 == 500_000_000 / 999_999_999
    bars = create_dataframe(
        spark, [bar("A", f"2024-01-0{n + 1}", close) for n, close in enumerate(closes)]
    )
    assert collect_sorted_tuples(drawdown.max_drawdown(bars), "trough_time") == [
        (datetime(2024, 1, 4),)
    ]


def test_close_far_above_previous_peak_is_not_a_drawdown(spark):
    closes = (0.0002, 0.0001, 99999.9999)
    bars = create_dataframe(
        spark, [bar("A", f"2024-01-0{n + 1}", close) for n, close in enumerate(closes)]
    )
    actual = collect_sorted_tuples(
        drawdown.max_drawdown(bars), "drawdown", "recovery_time"
    )
    assert actual == [(0.5, datetime(2024, 1, 3))]


@given(
    st.lists(st.floats(0.0001, 99_999), min_size=1, max_size=300), st.floats(0.01, 1)
)
@settings(deadline=None)
def test_exponential_average_matches_recurrence(values, alpha):
    expected = [values[0]]
    for value in values[1:]:
        expected.append((1 - alpha) * expected[-1] + alpha * value)
    assert exponential_average(np.array(values), alpha) == pytest.approx(
        expected, rel=1e-10
    )


@given(st.lists(st.integers(9_650, 10_350), min_size=1, max_size=60), st.integers(1, 9))
@settings(deadline=None, max_examples=300)
def test_chained_segment_transitions_match_sequential_scan(prices, size):
    count = len(prices)
    history = pa.table(
        {
            "symbol": ["A"] * count,
            "segment": [n // size for n in range(count)],
            "bar_time": list(range(count)),
            "ticks": prices,
        }
    )
    transitions = [
        swings._compute_segment_transitions(history.slice(start, size), 3)
        for start in range(0, count, size)
    ]
    for state in swings._propagate_candidates(
        pa.concat_tables(transitions), 3
    ).to_pylist():
        candidate, direction = 0, swings.UP
        for index, price in enumerate(prices[: state["segment"] * size]):
            if next_direction := swings._next_direction(
                direction, prices[candidate], price, 3
            ):
                candidate, direction = index, next_direction
        assert (state["bar_time"], state["direction"]) == (candidate, direction)
