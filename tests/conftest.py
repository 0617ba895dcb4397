"""Shared fixtures: one local Spark session and the test data folders.

The data folders come from ``TEST_DATA_DIR`` (the folder that holds
``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``).
"""

import os
import tempfile

import pytest

from kirana.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app="kirana-tests", shuffle_partitions=8,
                            driver_memory="4g")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kirana-test-cp-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="kirana-test-")
