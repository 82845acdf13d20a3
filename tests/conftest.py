"""Shared fixtures: one local Spark session per test run and data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 landing areas comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def landing(scale: str = "sf0.001") -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (SparkSession.builder.master("local[4]").appName("tickerlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def warehouse(scratch, request):
    # Spark reads paths as glob patterns, so keep brackets out of folder names.
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", request.node.name)[:60]
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch)
