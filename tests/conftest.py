"""Shared fixtures: one local Spark session and the folder of landed tables."""

import os

import pytest

from churnkit.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("churnkit-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    """The smallest landed folder, used by most tests."""
    return os.path.join(data_root, "sf0.01")
