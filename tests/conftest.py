"""Shared fixtures: one local SparkSession with its own warehouse and checkpoint folders.

Test data folders come from the TEST_DATA_DIR environment variable, which must name
the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("Set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="farebox-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("farebox-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="farebox-run-")
