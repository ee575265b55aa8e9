"""Shared fixtures: one local Spark session, and the table folders under TEST_DATA_DIR."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from tidewatch.session import build_session

    session = build_session("tidewatch-tests", "local[8]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables in {path}")
    return path


@pytest.fixture(scope="session")
def small():
    return os.path.join(data_root(), "sf0.001")
