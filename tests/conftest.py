"""Shared fixtures: one local Spark session, the test tables and DuckDB views over them.

The folder holding the sf0.001, sf0.01 and sf0.1 tables (and the ``odd`` copy with
nulls, repeated rows and repeated keys) comes from the TEST_DATA_DIR variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from spokewise.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spokewise-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"
