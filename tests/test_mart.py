"""Tests for the mart's aggregation rules, using inputs small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barloom.operators.dedup import latest_bars, deduplicate_bars
from barloom.operators.summary import daily_mart, build_period_mart, symbol_mart
from barloom.plans.mart_views import build_past_day_mart, build_recent_days_mart
from barloom.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    bar,
    create_dataframe,
    session_settings,
    collect_sorted_tuples,
)

DAY = "2024-01-02"

CASES = [
    bar("tie", f"{DAY} 10:15", 12, 50),
    bar("tie", f"{DAY} 10:00", 12, 50, open=10),
    bar("midnight", f"{DAY} 00:00", 1, 1),
    bar("zero", f"{DAY} 10:00", 0, 0),
    bar("numeric", f"{DAY} 10:00", 99.5, 9),
    bar("numeric", f"{DAY} 11:00", 100.5, 10),
    bar("large", f"{DAY} 10:00", 1, 2_000_000_000),
    bar("large", f"{DAY} 10:15", 1, 2_000_000_000),
    bar("smallest", f"{DAY} 10:00", 1, -(2**63)),
    bar("nulls", f"{DAY} 10:00", 4, None, open=None),
    bar("nulls", f"{DAY} 11:00", 6, 7, open=5),
    bar("void", f"{DAY} 10:00", None, None),
    bar("revised", f"{DAY} 10:00", 11, 5, open=10),
    bar("revised", f"{DAY} 10:00", 12, 6, open=10),
    bar("revised", f"{DAY} 10:00", 12, 6, open=10),
    bar("wicks", f"{DAY} 10:00", 5, high=99, low=1),
    bar("wicks", f"{DAY} 11:00", 6),
    bar("wicks", "2024-01-03 12:00", 4),
]


@pytest.fixture(scope="module")
def mart(spark):
    return {
        row.symbol: row
        for row in symbol_mart(
            deduplicate_bars(create_dataframe(spark, CASES))
        ).collect()
    }


def labels(row):
    return [
        row.max_volume_time_interval,
        row.max_close_time_interval,
        row.min_close_time_interval,
    ]


def test_ties_resolve_to_earliest_bar(mart):
    assert labels(mart["tie"]) == [f"{DAY} 09:45:00 - 10:15:00"] * 3
    assert mart["tie"].percent_diff == Decimal("20.00")


def test_midnight_bar_interval_starts_on_previous_day(mart):
    assert labels(mart["midnight"]) == ["2024-01-01 23:45:00 - 00:15:00"] * 3


def test_zero_opening_rate_keeps_row_with_null_percent_diff(mart):
    assert (mart["zero"].opening_rate, mart["zero"].percent_diff) == (0, None)


def test_min_and_max_use_numeric_comparison(mart):
    assert labels(mart["numeric"])[:2] == [f"{DAY} 10:45:00 - 11:15:00"] * 2
    assert mart["numeric"].percent_diff == Decimal("1.01")


def test_volumes_support_full_64_bit_range(mart):
    assert mart["large"].total_volume == 4_000_000_000
    assert mart["smallest"].max_volume_time_interval == f"{DAY} 09:45:00 - 10:15:00"


def test_nulls_are_ignored_by_min_and_max_and_not_filled(mart):
    row = mart["nulls"]
    assert (row.opening_rate, row.percent_diff, row.total_volume) == (None, None, 7)
    assert row.max_volume_time_interval == f"{DAY} 10:45:00 - 11:15:00"
    assert [mart["void"].total_volume, *labels(mart["void"])] == [None] * 4


def test_mart_uses_close_for_price_extremes_and_reports_latest_date(mart):
    assert labels(mart["wicks"])[1:] == [
        f"{DAY} 10:45:00 - 11:15:00",
        "2024-01-03 11:45:00 - 12:15:00",
    ]
    assert mart["wicks"].date == "2024-01-03"


def test_revised_bar_counts_twice_in_distinct_bars_and_once_in_latest_bars(spark, mart):
    latest = (
        symbol_mart(latest_bars(create_dataframe(spark, CASES)))
        .filter("symbol = 'revised'")
        .first()
    )
    assert (mart["revised"].total_volume, latest.total_volume) == (11, 6)
    assert mart["revised"].closing_rate == latest.closing_rate == 12


def test_percent_diff_is_rounded_before_subtracting_100(spark):
    changes = {
        (200, 199.99): "0.00",
        (200, 200.01): "0.01",
        (200, -199.99): "-200.00",
        (131.3689, 131.65): "0.21",
        (17.7583, 16.88): "-4.95",
        (0.0001, 99999.9999): "99999999800.00",
    }
    rows = [
        bar(pct, DAY, closing, open=opening)
        for (opening, closing), pct in changes.items()
    ]
    for expected, actual in collect_sorted_tuples(
        symbol_mart(create_dataframe(spark, rows)), "symbol", "percent_diff"
    ):
        assert actual == Decimal(expected)


def test_timestamp_in_dst_gap_is_formatted_without_adjustment(spark):
    row = symbol_mart(
        create_dataframe(spark, [bar("A", "2024-03-10 02:30")]), interval_minutes=5
    ).first()
    assert row.max_close_time_interval == "2024-03-10 02:25:00 - 02:35:00"


def test_timezone_aware_timestamps_are_formatted_in_session_timezone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "GMT+3"}):
        epoch = F.timestamp_seconds(F.lit(0))
        bars = create_dataframe(spark, [bar("A", DAY, 0, 0)]).withColumn(
            "bar_time", epoch
        )
        row = symbol_mart(bars).first()
    assert (row.date, labels(row)) == (
        "1970-01-01",
        ["1970-01-01 02:45:00 - 03:15:00"] * 3,
    )


def test_mart_is_independent_of_row_order_partitioning_and_duplicates(spark, awkward):
    df = read_table(spark, awkward, "time_series")
    shuffled_df = df.unionByName(df).repartition(7, F.xxhash64("arrival_id"))
    assert_tables_equal(
        daily_mart(deduplicate_bars(shuffled_df)), daily_mart(deduplicate_bars(df))
    )


def test_volumes_at_each_grain_sum_to_symbol_totals(spark, awkward):
    bars = deduplicate_bars(read_table(spark, awkward, "time_series"))
    totals = dict(collect_sorted_tuples(symbol_mart(bars), "symbol", "total_volume"))
    by_grain = (
        build_period_mart(bars, ("week", "year"))
        .groupBy("grain", "symbol")
        .sum("total_volume")
    )
    expected = [
        (grain, *total) for grain in ("week", "year") for total in totals.items()
    ]
    assert collect_sorted_tuples(by_grain) == expected


def test_past_day_mart_includes_both_midnight_boundaries(spark):
    times = ("2024-01-01 23:59:59", "2024-01-02", "2024-01-03", "2024-01-03 00:00:01")
    df = create_dataframe(
        spark, [bar("A", time, volume=10**index) for index, time in enumerate(times)]
    )
    mart_df = build_past_day_mart(df, date(2024, 1, 5), days_back=3)
    assert collect_sorted_tuples(mart_df, "total_volume", "date") == [
        (110, "2024-01-03")
    ]


def test_recent_days_mart_respects_sort_by(spark):
    volumes = {"A": None, "B": 5, "C": 9, "D": 5}
    rows = [bar(symbol, DAY, volume=volume) for symbol, volume in volumes.items()]
    rows += [bar("early", "2023-12-31 23:59:59"), bar("today", "2024-01-03")]
    mart_df = build_recent_days_mart(
        create_dataframe(spark, rows),
        date(2024, 1, 3),
        days=2,
        sort_by=["total_volume"],
    )
    assert collect_sorted_tuples(mart_df, "sort_position", "symbol") == list(
        enumerate("BDCA", start=1)
    )
