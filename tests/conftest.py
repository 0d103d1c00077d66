"""Shared fixtures: one local Spark session and the test tables' folder."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from carelake.session import build_session


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="carelake-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="carelake-tests-")
        session.conf.set("carelake.output.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")
