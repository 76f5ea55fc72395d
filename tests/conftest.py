"""Shared fixtures: one local Spark session, the test tables, and a DuckDB
connection with the same tables registered as views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["request_loads", "api_pages", "refresh_runs", "complaint_categories"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="citydesk-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("citydesk-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{work}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def duck_for(folder: str, timezone: str = "America/New_York") -> duckdb.DuckDBPyConnection:
    """DuckDB with the tables of ``folder`` as views.  A non-UTC session zone
    checks that the independent SQL does not depend on it."""
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{timezone}'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)

os.environ["TZ"] = "UTC"
try:
    import time as _time

    _time.tzset()
except AttributeError:
    pass
