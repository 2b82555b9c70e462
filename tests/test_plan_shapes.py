"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import JOBS, bar, get_physical_plan, write_tables


def get_job_plan(spark, data_dir, job_name):
    return get_physical_plan(JOBS[job_name](spark, data_dir))


def assert_partial_aggregation_before_both_shuffles(plan):
    assert (
        len(re.findall(r"Exchange .*\n.*Aggregate\(", plan))
        == plan.count("Exchange")
        == 2
    )
    assert "Window" not in plan


@pytest.mark.parametrize("name", ["running_vwap", "realized_volatility"])
def test_intraday_windows_shuffle_once(spark, sample, name):
    plan = get_job_plan(spark, sample, name)
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow", plan)


def test_duplicates_are_partially_aggregated_before_each_shuffle(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, time_series=[bar("A", "1970-01-01", 0, 1)] * 6_000
    )
    assert_partial_aggregation_before_both_shuffles(
        get_job_plan(spark, data_dir, "daily_mart")
    )
    assert JOBS["daily_mart"](spark, data_dir).first().total_volume == 1


@pytest.mark.parametrize("name", ["daily_mart", "symbol_mart"])
def test_marts_use_partial_aggregation_before_both_shuffles(spark, sample, name):
    assert_partial_aggregation_before_both_shuffles(get_job_plan(spark, sample, name))


@pytest.mark.parametrize(
    "name",
    ["converted_rates", "rolling_price_bands", "exponential_averages", "swing_points"],
)
def test_raw_rows_are_deduplicated_once(spark, sample, monkeypatch, name):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_job_plan(spark, sample, name))
    assert len(re.findall(r"FileScan parquet \[arrival_id", "".join(plans))) == 1


def test_date_filter_is_pushed_down(spark, sample):
    plan = get_job_plan(spark, sample, "previous_day_mart")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(bar_time", plan)


def test_deduplication_prunes_unused_columns(spark, sample):
    (scan,) = re.findall(
        r"FileScan parquet \[(.*?)\]", get_job_plan(spark, sample, "volume_spikes")
    )
    assert set(re.findall(r"(\w+)#", scan)) == {
        "arrival_id",
        "bar_time",
        "volume",
        "symbol",
    }


def test_top_movers_applies_partial_limit_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_job_plan(spark, sample, "top_movers")
    )


@pytest.mark.parametrize(
    "name", ["running_vwap", "trailing_day_range", "realized_volatility"]
)
def test_bar_windows_are_partitioned_by_symbol_and_date(spark, sample, name):
    partition_keys = re.findall(
        r"windowspecdefinition\((\w+)#\d+, (\w+)#", get_job_plan(spark, sample, name)
    )
    assert set(partition_keys) == {("symbol", "trade_date")}


@pytest.mark.parametrize(
    "name",
    ["converted_rates", "watchlist_correlations", "missing_day_ranges", "max_drawdown"],
)
def test_no_cartesian_or_nested_loop_joins(spark, sample, name):
    assert not re.search(
        "CartesianProduct|NestedLoop", get_job_plan(spark, sample, name)
    )
