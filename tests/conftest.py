"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import tempfile

import pytest
from helpers import data_dir

from streamlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        master="local[4]", app_name="streamlens-tests", shuffle_partitions=4,
        checkpoint_dir=f"{scratch}/checkpoints",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_dir() / "odd")
