"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests import odd_tables
from tests.support import INPUT_TABLES, write_table
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Allow one retry per task so that tests can inject a task failure.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(scratch_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the directory of sample tables, which have a few thousand rows each."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Write multi-file tables with nulls, duplicates, extreme values and edge-case texts."""
    data_dir = tmp_path_factory.mktemp("odd")
    for table, rows in odd_tables.build().items():
        write_table(data_dir, table, rows, files=3)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write empty input tables and return their directory."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        write_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture
def source(tmp_path):
    """Return an unused directory path for the test's input data."""
    return str(tmp_path / "source")


@pytest.fixture
def target(tmp_path):
    """Return an unused root path for the test's output data lake."""
    return str(tmp_path / "lake")
