"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

import os
import tempfile

import pytest

from roomsense.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="roomsense-test-")
    session = build_session(
        app_name="roomsense-tests", master="local[4]", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": scratch,
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    """The smallest scale of the landed tables."""
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir():
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    odd = f"{data_root()}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables next to the test data")
    return odd


@pytest.fixture()
def scratch_dir(tmp_path):
    return str(tmp_path)
