"""Shared Spark session and data folder for the tests.

The data folder (holding sf0.001, sf0.01 and sf0.1) comes from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("ledgerloom-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="ledgerloom-test-checkpoints-")
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerloom-test-")
