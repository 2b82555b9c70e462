"""Tests that each job with a reference SQL query matches its columns, types and rows."""

import pytest

from tests.support import JOBS, SQL_STATEMENTS, assert_matches_sql, write_tables


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(spark, mixed, name):
    assert_matches_sql(spark, name, mixed)


@pytest.mark.parametrize(
    "name",
    [
        "nightly_run",
        "raw_layer_replay",
        "strategy_backtest",
        "keyed_table_build",
        "raw_volume_report",
        "co_movement_groups",
        "similar_symbols",
        "max_drawdown",
        "market_factor",
        "market_regimes",
        "unusual_days",
        "volume_profile_clusters",
        "stream_trading_sessions",
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert JOBS[name](spark, write_tables(tmp_path)).count() == 0
