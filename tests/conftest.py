"""Shared fixtures for the local Spark session and the input tables."""

import os
from pathlib import Path

import pytest

from barloom.session import build_session
from tests import awkward_market
from tests.support import read_rows, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="compare the jobs with their SQL on this folder instead"
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "barloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            # Use a time zone with DST for the JVM and session; results must not depend on it.
            "spark.driver.extraJavaOptions": (
                f"-Duser.timezone=America/New_York -Dderby.system.home={scratch_dir}"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_market.tables())


@pytest.fixture(scope="session")
def mixed(spark, request, data_root, tmp_path_factory) -> str:
    """Return a directory of tables combining the smallest sample with the edge-case dataset."""
    if tables_dir := request.config.getoption("--tables", None):
        return tables_dir
    tables = awkward_market.tables()
    for name in tables.keys() - {"app_settings"}:
        tables[name] += read_rows(data_root / "sf0.001" / f"{name}.parquet")
    return write_tables(tmp_path_factory.mktemp("mixed"), **tables)
