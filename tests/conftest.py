"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; the small ``odd`` copy (nulls, repeats, repeated keys) sits beside
it when present.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("marquee-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/shared")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def odd_dir_of(data_root: str) -> str | None:
    """The folder of odd rows beside the scale folders, if there is one."""
    for cand in (os.path.join(data_root, "odd"), os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")):
        if os.path.exists(os.path.join(cand, "movie_ratings.parquet")):
            return cand
    return None


@pytest.fixture(scope="session")
def table_dirs(data_root) -> list[str]:
    """The folders every table-level comparison runs on: sf0.001 and the odd rows."""
    dirs = [os.path.join(data_root, "sf0.001")]
    odd = odd_dir_of(data_root)
    if odd:
        dirs.append(odd)
    return dirs
