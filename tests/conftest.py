"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from carteira.session import CHECKPOINT_KEY, builder


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return data_root()


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    session = builder("local[*]", app_name="carteira-tests", shuffle_partitions=8).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_KEY, None) and not session.sparkContext.getCheckpointDir():
        # Tests run on one machine, so a fresh local folder stands in for the shared one.
        folder = tempfile.mkdtemp(prefix="carteira-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
