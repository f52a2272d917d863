"""Shared fixtures: one local Spark session and the sample books."""

from __future__ import annotations

import os
import tempfile

import pytest

from creditlake.session import build_session

def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="creditlake-tests-", dir="/tmp")
    session = build_session("local[4]", 4, "creditlake-tests",
                            {"spark.sql.warehouse.dir": f"{scratch}/warehouse",
                             "spark.checkpoint.dir": f"{scratch}/checkpoints"})
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
