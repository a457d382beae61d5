"""Shared fixtures: one local Spark session, the test data folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest

from tremor.session import local_session

TABLES = ("sensor_messages", "accel_history", "accel_feed", "forecast_feed",
          "ingest_requests", "archive_files")


# A backup of 140 MB needs more than the usual heap of 1 GB.
os.environ.setdefault("PYSPARK_SUBMIT_ARGS", "--driver-memory 4g pyspark-shell")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tremor-tests-")
    s = local_session("tremor-tests", cores=8, checkpoint_dir=os.path.join(scratch, "checkpoints"))
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield s


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="tremor-run-")


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
