"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import importlib
import math
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.catalog import AREAS, get_all_jobs, get_area_jobs
from barloom.operators.sql import DAILY_RETURNS
from barloom.schema import TABLE_SCHEMAS

JOBS = get_all_jobs()

SQL_STATEMENTS = {
    name: statement
    for area in AREAS
    for name in get_area_jobs(area)
    if (
        statement := getattr(
            importlib.import_module(f"barloom.{area}.sql"), name.upper(), None
        )
    )
}

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def to_datetime(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def price(value) -> Decimal | None:
    return None if value is None else round(Decimal(str(value)), 4)


def bar(symbol, bar_time, close=10, volume=100, **overrides) -> dict:
    """Build a raw bar row. Prices default to ``close`` and ``loaded_at`` to 02:00 the next day."""
    bar_time = to_datetime(bar_time)
    midnight = datetime.combine(bar_time or datetime(2024, 1, 1), datetime.min.time())
    default_loaded_at = midnight + timedelta(hours=26)
    return {
        "arrival_id": overrides.get("arrival"),
        "bar_time": bar_time,
        "open_price": price(overrides.get("open", close)),
        "high_price": price(overrides.get("high", close)),
        "low_price": price(overrides.get("low", close)),
        "close_price": price(close),
        "volume": volume,
        "symbol": symbol,
        "loaded_at": to_datetime(overrides.get("loaded", default_loaded_at)),
    }


def assign_arrival_ids(rows: list[dict]) -> list[dict]:
    """Fill each missing ``arrival_id`` with the row's 1-based position."""
    return [
        {**row, "arrival_id": row["arrival_id"] or index}
        for index, row in enumerate(rows, 1)
    ]


def to_arrow(table_name: str, rows: list) -> pa.Table:
    """Convert dicts or tuples to an Arrow table using the named input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    if "arrival_id" in schema.names:
        records = assign_arrival_ids(records)
    return pa.Table.from_pylist(records, schema)


def create_dataframe(
    spark: SparkSession, rows: list, table_name: str = "time_series"
) -> DataFrame:
    return spark.createDataFrame(to_arrow(table_name, rows), TABLE_SCHEMAS[table_name])


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(path: Path) -> list[dict]:
    return pq.ParquetFile(path).read().to_pylist()


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    # The reference queries favour clarity over efficiency, so fail fast on oversized inputs.
    limits = {"memory_limit": "4GB", "max_temp_directory_size": "0GB"}
    with duckdb.connect(config=limits) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(statement).to_arrow_table()


def exact_return_vectors(data_dir: str) -> pd.DataFrame:
    """Return unit vectors of daily returns for symbols with at least 20 returns, not all zero."""
    returns = run_sql(f"FROM {DAILY_RETURNS}", data_dir).to_pandas()
    matrix = returns.pivot(index="symbol", columns="trade_date", values="change")
    matrix = matrix[(matrix.count(axis=1) >= 20) & matrix.any(axis=1)].fillna(0.0)
    return matrix.div(np.linalg.norm(matrix, axis=1), axis=0)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def floats_last_key(row: tuple) -> list:
        return [
            (val is None, val)
            for _, val in sorted(zip(is_float, row), key=lambda x: x[0])
        ]

    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    return sorted(
        zip(*[column.to_pylist() for column in table.columns]), key=floats_last_key
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(
    spark: SparkSession, job_name: str, data_dir: str | Path
) -> None:
    expected = run_sql(SQL_STATEMENTS[job_name], data_dir)
    assert expected.num_rows > 0
    assert_tables_equal(JOBS[job_name](spark, str(data_dir)), expected)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls last."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def rows_moved(spark: SparkSession):
    """Collect row count metrics for the Spark jobs run inside the context.

    On exit, the result holds the ``shuffled``, ``written`` and ``read`` counts and the ``stages``.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = SimpleNamespace()
    job_group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "counting moved rows")
    try:
        yield metrics
    finally:
        context.clearJobGroup()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # In a long-running session, skipped stages are quickly evicted from the status store.
    retained_stage_ids = filter(
        tracker.getStageInfo, {n for job in jobs for n in job.stageIds}
    )
    stages = list(map(context.statusStore().lastStageAttempt, retained_stage_ids))
    metrics.shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.written = sum(stage.outputRecords() for stage in stages)
    metrics.read = sum(stage.inputRecords() for stage in stages)
    metrics.stages = stages


def get_max_task_shuffle_rows(spark: SparkSession, stages: list) -> int:
    """Return the maximum number of shuffle records read by a single task in the given stages."""
    store = spark.sparkContext._jsc.sc().statusStore()
    task_lists = [
        store.taskList(s.stageId(), s.attemptId(), s.numTasks()) for s in stages
    ]
    tasks = [
        task_list.apply(i) for task_list in task_lists for i in range(task_list.size())
    ]
    return max(
        task.taskMetrics().get().shuffleReadMetrics().recordsRead() for task in tasks
    )


class Stopped(Exception):
    """Raised to simulate a killed process."""


def inject_failure(target, attribute: str, when: str = ""):
    """Patch a function to raise ``Stopped`` if any positional argument contains ``when``."""
    original = getattr(target, attribute)

    def fail_on_match(*args, **kwargs):
        if any(when in str(arg) for arg in args):
            raise Stopped
        return original(*args, **kwargs)

    return mock.patch.object(target, attribute, fail_on_match)
