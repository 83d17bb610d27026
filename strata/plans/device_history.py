"""Devices over time: periods of unchanged name and status, and readings with what held at their time.

The master says what holds now. The change feed says when it came to hold, so each device's
changes are collapsed into periods, and every Core reading finds the one period it falls in.
Later changes never alter earlier periods, so past reports stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.predicates import is_present
from strata.session import new_run_dir
from strata.sources.tables import Warehouse, read_table

FACT_COLUMNS = (
    "device_id", "event_timestamp", "event_type", "event_date", "metric_value",
    "device_version", "device_name", "status_at_reading", "was_active",
)


def device_periods(master: DataFrame, feed: DataFrame) -> DataFrame:
    """Each device's periods of unchanged name and status, numbered in time order.

    A master device starts with its values there, from an open start. Of several changes at one
    instant the highest change_seq counts. A change that repeats the values in force starts no
    period. Feed rows without a device id are dropped; other ids are taken exactly as given.
    """
    values = F.struct("device_name", "status")
    changes = feed.where(is_present("device_id")).groupBy("device_id", "changed_at").agg(
        F.max(F.struct("change_seq", "device_name", "status")).alias("c")
    ).select("device_id", F.col("changed_at").alias("valid_from"), F.struct("c.device_name", "c.status").alias("now"))
    first = master.select("device_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), values.alias("now"))
    in_time = Window.partitionBy("device_id").orderBy(F.asc_nulls_first("valid_from"))
    # The struct itself is never NULL, so its lag is NULL only for a device's first values.
    before = F.lag("now").over(in_time)
    changed = first.unionByName(changes).withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
    return changed.select(
        "device_id", F.row_number().over(in_time).cast("bigint").alias("version"),
        "now.device_name", "now.status", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def reading_facts(core: DataFrame, periods: DataFrame) -> DataFrame:
    """Every Core reading with the version, name and status of its device at that time.

    Periods of a device do not overlap, so the join neither loses nor doubles a reading. It is an
    equality on the device with the times as a further condition. A device with a large share of the
    readings is one key of that join: adaptive execution splits its readings over several tasks,
    each with a copy of the device's few periods. It can do so only where `periods` is a stored
    table; periods that are computed in the same plan arrive already dealt out by device.
    """
    p = periods.select(
        F.col("device_id").alias("_id"), F.col("version").alias("device_version"), "device_name",
        F.col("status").alias("status_at_reading"), "valid_from", "valid_to")
    at = F.col("event_timestamp")
    within = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    found = core.join(p, (F.col("device_id") == F.col("_id")) & within, "left")
    return found.withColumn("was_active", F.coalesce(F.col("status_at_reading") == "ACTIVE", F.lit(False))).select(*FACT_COLUMNS)


def device_master_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every device's name and status over time, from the master and its change feed."""
    return device_periods(read_table(spark, folder, "device_master"), read_table(spark, folder, "device_feed"))


def build_reading_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the fact table for reports from Core and writes it partitioned by event date."""
    wh = Warehouse(spark, new_run_dir(spark, "facts"))
    wh.device_history_write(device_master_history(spark, folder))
    wh.facts_write(reading_facts(read_table(spark, folder, "core_telemetry"), wh.device_history()))
    return wh.facts().select(*FACT_COLUMNS)
