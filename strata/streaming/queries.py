"""Streaming jobs over a folder of tables, stated as their final result after all input arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.session import new_run_dir
from strata.sources.tables import Warehouse, read_table
from strata.streaming import jobs


def _table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stream over one table, stored as a file or as a folder of files.

    A stream reads a folder or a pattern, so the path ends in a pattern that only the table's name fits.
    """
    return jobs.file_stream(spark, f"{folder.rstrip('/')}/{name}.parque[t]", read_table(spark, folder, name).schema)


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day rows, critical-null and orphan counts, ratio and gate, maintained from a stream."""
    run = new_run_dir(spark, "quality-monitor")
    jobs.quality_monitor(_table_stream(spark, folder, "telemetry_raw"), read_table(spark, folder, "device_master"),
                         f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out").select(
        "logical_date", "rows", "critical_null_rows", "orphan_rows", "null_ratio", "passed")


def stream_reject_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Reject records emitted as staged rows stream in, read back from the exactly-once sink."""
    run = new_run_dir(spark, "reject-feed")
    jobs.reject_feed(_table_stream(spark, folder, "telemetry_raw"), read_table(spark, folder, "device_master"),
                     f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def catch_up_landing_stream(spark: SparkSession, folder: str, now: str | dt.datetime | None = None) -> DataFrame:
    """Stages each arriving landing file once and loads its day; one row per file with its outcome."""
    run = new_run_dir(spark, "catch-up")
    wh = Warehouse(spark, f"{run}/warehouse")
    wh.core_from(read_table(spark, folder, "core_telemetry"))
    jobs.catch_up(_table_stream(spark, folder, "landing_files"), wh, read_table(spark, folder, "device_master"),
                  f"{run}/checkpoint", now)
    return wh.file_log().select("path", "logical_date", "status", "staged_rows")


def stream_core_upsert(spark: SparkSession, folder: str, now: str | dt.datetime | None = None) -> DataFrame:
    """Core after merging every micro-batch of staged rows, later logical dates winning."""
    run = new_run_dir(spark, "core-stream")
    wh = Warehouse(spark, f"{run}/warehouse")
    wh.core_from(read_table(spark, folder, "core_telemetry"))
    jobs.core_merge(_table_stream(spark, folder, "telemetry_raw"), wh, read_table(spark, folder, "device_master"),
                    f"{run}/checkpoint", now)
    return wh.core()
