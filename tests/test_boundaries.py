"""Boundary condition tests for each job, with manually calculated expected results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import JOBS, bar, to_datetime, collect_sorted_tuples, write_tables

START = datetime(2024, 1, 1, 10)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(
        job_name: str, rows: list[dict], *columns: str, **tables: list
    ) -> list[tuple]:
        data_dir = write_tables(tmp_path, time_series=rows, **tables)
        return collect_sorted_tuples(JOBS[job_name](spark, data_dir), *columns)

    return run_job


def daily(symbol: str, closes: list[float], first_day: int = 0) -> list[dict]:
    return [
        bar(symbol, START + timedelta(n), close)
        for n, close in enumerate(closes, first_day)
    ]


def test_conversion_looks_back_at_most_sixty_minutes_and_ignores_future_rates(run):
    times = [
        "01 23:29:59",
        "01 23:30:00",
        "02 00:30:00",
        "02 00:30:00.000001",
        "02 00:31:00",
    ]
    rows = [bar("A", f"2024-01-{time}", 1.5) for time in times]
    rows += [bar("QUVLOM", "2024-01-01 23:30", 2), bar("QUVLOM", "2024-01-02 00:31", 4)]
    actual = run("converted_rates", rows, "bar_time", "converted_close")
    assert [converted for _, converted in actual] == [None, 3.0, 3.0, None, 6.0]


def test_gap_must_exceed_fifteen_minutes_within_same_day(run):
    times_of_day = [
        "09:00:00",
        "09:15:00",
        "09:30:01",
        "10:00:01",
        "10:30:02",
        "23:00:00",
    ]
    times = [to_datetime(f"2024-01-01 {time_of_day}") for time_of_day in times_of_day]
    rows = [bar("A", time) for time in [*times, "2024-01-02 09:00"]]
    expected = zip(times[1:], times[2:], (1, 1, 2, 49))
    assert run("intraday_gaps", rows, "gap_start", "gap_end", "missing_bars") == list(
        expected
    )


def test_top_movers_breaks_tenth_place_tie_by_ascending_symbol(run):
    rows = [bar(f"TOP{n}", START, 120 - n, 0, open=100) for n in range(9)]
    rows += [bar(symbol, START, 101, 0, open=100) for symbol in ("a", "Z")]
    rows += [
        bar("FLAT", START, 100, 5, open=100),
        bar("DOWN", START, 99.5, -1, open=100),
    ]
    assert run("top_movers", rows, "board", "place", "symbol", "percent_diff") == [
        ("active", 1, "FLAT", 0),
        *[("gainers", n + 1, f"TOP{n}", 20 - n) for n in range(9)],
        ("gainers", 10, "Z", 1),
        ("losers", 1, "DOWN", Decimal("-0.5")),
    ]


def test_median_of_even_count_averages_middle_two_values(run):
    closes = {
        "A": [100, 90, 45, 1],
        "B": [100, 100, 80, 1],
        "C": [100, 120, 132],
        "D": [100, 300],
    }
    rows = [row for symbol, prices in closes.items() for row in daily(symbol, prices)]
    assert run("market_index", rows) == [
        (date(2024, 1, 2), 2, 1, 1, pytest.approx(0.1), pytest.approx(110)),
        (date(2024, 1, 3), 1, 2, 0, pytest.approx(-0.2), pytest.approx(88)),
    ]


def test_beta_requires_twenty_market_days(run):
    rows = [row for symbol in "ABC" for row in daily(symbol, [100, 125] * 10 + [100])]
    rows += daily("WILD", [100, 200] * 10 + [100]) + daily("FLAT", [7] * 21)
    rows += daily("YOUNG", [100, 125] * 10)
    approx_one = pytest.approx(1)
    assert run("market_beta", rows) == [
        *[(symbol, 20, approx_one, approx_one) for symbol in "ABC"],
        ("FLAT", 20, 0, None),
        ("WILD", 20, pytest.approx(1.5 / 0.45), approx_one),
    ]


def test_load_lateness_uses_discrete_percentiles_and_exclusive_one_day_threshold(run):
    loaded_at = "2024-01-03 00:00:00"
    times = [
        "2024-01-03 00:00:00.5",
        "2024-01-02 23:59",
        "2024-01-02 00:00",
        "2024-01-01 23:59:59",
    ]
    rows = [bar("A", time, loaded=loaded_at) for time in times]
    rows.append(bar("A", times[1], loaded="2024-01-09"))
    assert run("load_lateness", rows) == [
        (date(2024, 1, 3), 4, 4, 1, 60, 86_401),
        (date(2024, 1, 9), 1, 0, 0, None, None),
    ]


def test_volume_spike_must_exceed_three_times_twenty_day_median(run):
    volumes = {
        "AT": [10, 20] * 10 + [45],
        "OVER": [10, 20] * 10 + [46],
        "YOUNG": [1] * 19 + [99],
    }
    rows = [
        bar(symbol, START + timedelta(day), volume=volume)
        for symbol, daily_volumes in volumes.items()
        for day, volume in enumerate(daily_volumes)
    ]
    assert run("volume_spikes", rows) == [
        ("OVER", date(2024, 1, 21), 46, 15.0, 46 / 15)
    ]


def test_reversal_of_exactly_three_percent_confirms_earliest_extreme(run):
    rows = daily("A", [99, 100, 100, 97.0001, 97, 99.9099, 99.91])
    days = [START + timedelta(n) for n in range(7)]
    assert run("swing_points", rows, "bar_time", "swing_kind", "confirmed_at") == [
        (days[1], "peak", days[4]),
        (days[4], "trough", days[6]),
    ]


def test_gap_of_exactly_one_hour_does_not_split_session(run):
    times = [
        to_datetime(f"2024-01-{time}")
        for time in ("01 23:30", "02 00:30", "02 01:30:01")
    ]
    rows = [bar("A", time) for time in times]
    actual = run(
        "stream_trading_sessions", rows, "session_start", "session_end", "bar_count"
    )
    assert actual == [(times[0], times[1], 2), (times[2], times[2], 1)]


def test_backtest_trades_at_next_close_after_signal(run):
    closes = [10, 10, 10, 10, 10, 20, 40, 10, 5, 50]
    rows = (
        daily("A", closes)
        + daily("LATE", [4, 8], first_day=7)
        + daily("OTHER", [1] * 12)
    )
    actual = run(
        "strategy_backtest", rows, watchlists=[(1, "A"), (2, "A,LATE,A,NEVER")]
    )
    equity_curve = [1] * 6 + [0.999, 0.999 / 4, 0.999**2 / 8, 0.999**2 / 8]
    invested = [0] * 6 + [1, 1, 0, 0]
    late_hold = [1] * 8 + [2, 2]
    single = [(nav, close / 10) for nav, close in zip(equity_curve, closes)]
    combined = [
        ((nav + 1) / 2, (hold + late) / 2)
        for (nav, hold), late in zip(single, late_hold)
    ]
    assert [row[4] for row in actual] == invested * 2
    for row, expected in zip(actual, single + combined):
        assert all(map(math.isclose, row[2:4], expected))


def test_daily_returns_skip_day_whose_only_close_was_revised_to_null(run):
    rows = [*daily("A", [100, 999]), *daily("A", [None], first_day=1)]
    rows += [
        bar("A", "2024-01-05 09:00", 1, open=50),
        bar("A", "2024-01-05 10:00", 125),
    ]
    assert run("daily_returns", rows) == [
        ("A", date(2024, 1, 1), 100, None, None, None),
        ("A", date(2024, 1, 5), 125, date(2024, 1, 1), 0.25, -0.5),
    ]


def test_resampling_excludes_bucket_end_and_preserves_null_close(run):
    bars = {"10:00:00": (5, 1), "10:29:59": (None, 2), "10:30:00": (7, 4)}
    rows = [
        bar("A", f"2024-01-01 {time_of_day}", *values)
        for time_of_day, values in bars.items()
    ]
    actual = run(
        "resample_bars", rows, "width_minutes", "open_price", "close_price", "volume"
    )
    assert actual == [(30, 5, None, 3), (30, 7, 7, 4), (60, 5, 7, 7), (1440, 5, 7, 7)]


def test_resampling_deduplicates_to_latest_arrival_and_drops_null_keys(run):
    null_key_rows = [bar(None, "2024-01-01 10:00"), bar("A", None)]
    assert run("resample_bars", []) == run("resample_bars", null_key_rows) == []
    revised = bar("A", "2024-01-01 10:00", None, None, arrival=9)
    rows = [revised, bar("A", "2024-01-01 10:00", 5, 1), revised, *null_key_rows]
    actual = run(
        "resample_bars", rows, "width_minutes", "high_price", "volume", "bar_count"
    )
    assert actual == [(width, None, None, 1) for width in (30, 60, 1440)]


def test_gaps_are_forward_filled_but_not_across_midnight(run):
    rows = [
        bar("A", "2024-01-01 22:59:59", 5, None),
        bar("A", "2024-01-01 23:15", 6, 3),
    ]
    rows.append(bar("A", "2024-01-02 00:20", 7, 4))
    assert run(
        "gap_filled_bars", rows, "slot_start", "close_price", "volume", "is_filled"
    ) == [
        (to_datetime("2024-01-01 22:45"), 5, 0, False),
        (to_datetime("2024-01-01 23:00"), 5, 0, True),
        (to_datetime("2024-01-01 23:15"), 6, 3, False),
        (to_datetime("2024-01-02 00:15"), 7, 4, False),
    ]


def test_vwap_ignores_non_positive_volume_and_resets_at_midnight(run):
    bars = {
        "01 09:00": (9, -5),
        "01 10:00": (10, 1),
        "01 23:59": (20, 3),
        "02 00:00": (30, 2),
    }
    rows = [bar("A", f"2024-01-{time}", *values) for time, values in bars.items()]
    actual = [row[2:] for row in run("running_vwap", rows)]
    assert actual == [(0, None), (1, 10), (4, 17.5), (2, 30)]


def test_trailing_range_excludes_bar_exactly_one_day_old(run):
    bars = {"01 10:00:00": (99, 1), "01 10:00:01": (5, 2), "02 10:00:00": (7, 4)}
    rows = [bar("A", f"2024-01-{time}", *values) for time, values in bars.items()]
    actual = [row[2:] for row in run("trailing_day_range", rows)]
    assert actual == [(1, 99, 99, 1), (2, 99, 5, 3), (2, 7, 5, 6)]


def test_crossover_treats_equal_moving_averages_as_not_above(run):
    rows = daily("A", [10] * 20 + [12, 8])
    assert run("moving_average_crossovers", rows) == [
        ("A", date(2024, 1, 21), "up", 10.4, 10.1),
        ("A", date(2024, 1, 22), "down", 10, 10),
    ]


def test_equal_yearly_returns_share_momentum_rank(run):
    closes = {"A": 150, "B": 120, "C": 120.004, "D": 90, "ELEVEN": 500}
    rows = [bar(symbol, "2024-01-31", close) for symbol, close in closes.items()]
    rows += [bar(symbol, "2023-01-31", 100) for symbol in "ABCD"] + [
        bar("ELEVEN", "2023-02-28")
    ]
    actual = run(
        "monthly_momentum", [], "symbol", "market_rank", "decile", monthly_series=rows
    )
    assert actual == [("A", 1, 1), ("B", 2, 3), ("C", 2, 3), ("D", 4, 8)]


def test_reverted_revision_counts_differently_at_each_deduplication_level(run):
    rows = [bar("A", START, volume=volume) for volume in (1, 10, 1)] + [bar("A", None)]
    assert run("duplicate_volume_audit", rows) == [("A", 3, 2, 1, 12, 11, 1)]


def test_price_alerts_trigger_at_exactly_five_percent_and_ignore_late_bars(run):
    rows = [*daily("A", [100, 105, 110.2499]), bar("A", START - timedelta(1), 1)]
    assert run("stream_price_alerts", rows, "arrival_id", "direction") == [(2, "up")]


def test_missing_day_range_spans_non_trading_day(run):
    rows = [bar(symbol, START + timedelta(n)) for symbol in "AB" for n in (0, 1, 3, 4)]
    rows += [
        bar("A", START + timedelta(2)),
        bar("C", START),
        bar("C", START + timedelta(4)),
    ]
    assert run("missing_day_ranges", rows) == [
        ("C", date(2024, 1, 2), date(2024, 1, 4), 2)
    ]


def test_relative_strength_starts_at_fourteenth_price_change(run):
    rows = daily("A", [*range(20, 35), 21]) + daily("FLAT", [5] * 15)
    assert run("relative_strength", rows, "symbol", "trade_date", "strength") == [
        ("A", date(2024, 1, 15), 100),
        ("A", date(2024, 1, 16), pytest.approx(50)),
        ("FLAT", date(2024, 1, 15), None),
    ]
