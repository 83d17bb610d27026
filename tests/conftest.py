"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from strata.session import build_session
from strata.sources.tables import STAGING_SCHEMA, Warehouse

NOW = dt.datetime(2026, 6, 21, 4, 0, 0)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", shuffle_partitions=8, app="strata-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-tests-"))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="strata-wh-"))


def staged_rows(spark, rows, extra_columns: tuple[str, ...] = ()):
    """Staged rows from tuples of the five raw fields, logical date, source row and extras.

    Each tuple: (device_id, event_timestamp, event_date, event_type, metric_value,
    logical_date, source_row, *extras). Lineage columns are filled in.
    """
    out = []
    for r in rows:
        dev, ts, d, et, mv, day, row, *extras = r
        day = dt.date.fromisoformat(day)
        out.append((dev, ts, d, et, mv, day, dt.datetime.combine(day + dt.timedelta(days=1), dt.time(4)),
                    f"landing/gw0001/telemetry_{day}.csv", row, *extras))
    schema = StructType(list(STAGING_SCHEMA.fields))  # add() changes a schema in place
    for c in extra_columns:
        schema = schema.add(c, "string")
    return spark.createDataFrame(out, schema)


def master_rows(spark, ids, status="ACTIVE"):
    return spark.createDataFrame(
        [(i, f"name {i}", status, NOW) for i in ids], "device_id string, device_name string, status string, updated_at timestamp_ntz")
