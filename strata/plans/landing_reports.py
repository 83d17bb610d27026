"""Checks on landing CSV files before they are staged: headers, drift, expected files, parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import BASE_STAGING_COLUMNS
from strata.sources import landing
from strata.sources.tables import read_table


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files")


def csv_header_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing file's header fields in order (files without data records give none)."""
    return landing.csv_headers(_files(spark, folder))


def csv_scan_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted landing file parsed into text rows bound by header name."""
    return landing.csv_scan(_files(spark, folder))


def landing_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Header names outside the base staging schema: first file date carrying each, and file count."""
    verdicts = landing.file_verdicts(landing.parse_files(_files(spark, folder)))
    staged = verdicts.where(F.col("status") == landing.STATUS_STAGED)
    names = staged.select(landing.logical_date_of(F.col("path")).alias("d"), F.explode("header").alias("column_name"))
    extra = names.where(~F.col("column_name").isin(list(BASE_STAGING_COLUMNS)))
    return extra.groupBy("column_name").agg(
        F.min("d").alias("first_date"), F.count(F.lit(1)).alias("files"))


def dated_source_lookup(spark: SparkSession, folder: str, start: str = "2026-06-01", end: str = "2026-06-30") -> DataFrame:
    """Every collector's expected daily file in the range: missing, empty or present."""
    files = _files(spark, folder)
    pattern = r"^inbox/([^/]+)/telemetry_\d{4}-\d{2}-\d{2}\.csv$"
    collectors = files.select(F.regexp_extract("path", pattern, 1).alias("collector")).where(
        F.col("collector") != "").distinct()
    days = F.sequence(F.lit(dt.date.fromisoformat(start)), F.lit(dt.date.fromisoformat(end)))
    expected = collectors.select("collector", F.explode(days).alias("logical_date")).withColumn(
        "path", F.format_string("inbox/%s/telemetry_%s.csv", F.col("collector"), F.date_format("logical_date", "yyyy-MM-dd")))
    verdicts = landing.file_verdicts(landing.parse_files(files)).select(
        F.col("path").alias("_p"), F.col("records"))
    joined = expected.join(verdicts, F.col("path") == F.col("_p"), "left")
    status = (
        F.when(F.col("_p").isNull(), F.lit("missing"))
        .when(F.col("records") == 0, F.lit("empty"))
        .otherwise(F.lit("present"))
    )
    return joined.select("collector", "logical_date", "path", status.alias("status"))
