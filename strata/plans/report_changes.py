"""Which figures of a past report have changed since, by how much, and which load changed them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.audit import audit_timestamp, ntz_literal
from strata.plans.pipeline import backfill_core
from strata.sources.tables import read_table

GROUP = ("event_date", "device_id", "event_type")


def report_changes(then: DataFrame, now: DataFrame) -> DataFrame:
    """Groups whose number of readings or sum differs between two states of Core.

    `changed_by` is the latest load among the group's present rows that the earlier state lacks, NULL
    when readings only left the group. Both states meet in one aggregate per reading, so a busy
    device costs no join.
    """
    reading = [*GROUP, "event_timestamp", "metric_value"]
    tagged = then.select(*reading, F.lit(True).alias("past"), F.lit(None).cast("date").alias("loaded")).unionByName(
        now.select(*reading, F.lit(False).alias("past"), F.col("logical_date").alias("loaded")))
    # A reading is one row in each state at most, since Core's key is unique.
    per = tagged.groupBy(*reading).agg(F.bool_or("past").alias("was"), F.bool_or(~F.col("past")).alias("is"), F.max("loaded").alias("loaded"))
    groups = per.groupBy(*GROUP).agg(
        F.count_if("was").alias("readings_then"), F.count_if("is").alias("readings_now"),
        F.try_sum(F.when(F.col("was"), F.col("metric_value"))).cast("decimal(38,9)").alias("sum_then"),
        F.try_sum(F.when(F.col("is"), F.col("metric_value"))).cast("decimal(38,9)").alias("sum_now"),
        F.max(F.when(~F.col("was"), F.col("loaded"))).alias("changed_by"))
    return groups.where((F.col("readings_then") != F.col("readings_now")) | ~F.col("sum_then").eqNullSafe(F.col("sum_now")))


def explain_report_changes(spark: SparkSession, folder: str, as_of: str = "2026-06-15 06:00:00",
                           start: str = "2026-06-01", end: str = "2026-06-30") -> DataFrame:
    """What has changed since `as_of` in the figures of the days before it."""
    staged, core, master = (read_table(spark, folder, t) for t in ("telemetry_raw", "core_telemetry", "device_master"))
    arrived = staged.where(F.col("ingestion_ts") <= ntz_literal(as_of))
    then, now = (backfill_core(core, rows, master, start, end, audit_timestamp(None)) for rows in (arrived, staged))
    past = F.col("event_date") < F.lit(dt.datetime.fromisoformat(as_of).date())
    return report_changes(then.where(past), now.where(past))
