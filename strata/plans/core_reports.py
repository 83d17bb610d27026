"""Reporting over Core: the curated daily mart, metric statistics, device activity, freshness.

Core is unique on (device_id, event_timestamp, event_type); every job here
is one or two aggregates over it. One device can hold a large share of the
rows, so groupings include a finer key than the device wherever the
report allows, and all aggregates combine map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.audit import ntz_literal
from strata.sources.tables import day_part, read_table


def _core(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "core_telemetry")


def _mean(c: str) -> Column:
    """The mean from an exact sum, so that it does not depend on row order; over doubles if the sum does not fit."""
    return F.coalesce(F.try_divide(F.try_sum(c).cast("double"), F.count(c).cast("double")), F.avg(F.col(c).cast("double")))


def curated_daily(core: DataFrame, master: DataFrame) -> DataFrame:
    """The daily mart: per event date, device and event type, readings and metric statistics,
    with the device name from the master (NULL for unknown devices).

    Readings are shuffled once, to the part of the event date that their group is written in.
    """
    metric = F.col("metric_value")
    placed = core.select("event_date", "device_id", "event_type", metric, day_part("device_id", "event_type").alias("_part"))
    mart = placed.repartition("event_date", "_part").groupBy("event_date", "_part", "device_id", "event_type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(metric).alias("metric_count"),
        F.try_sum(metric).try_cast("decimal(38,9)").alias("metric_sum"),
        F.min(metric).alias("metric_min"),
        F.max(metric).alias("metric_max"),
        _mean("metric_value").alias("metric_avg"),
    )
    names = master.select(F.col("device_id").alias("_mid"), "device_name").dropDuplicates(["_mid"])
    return mart.join(names, F.col("device_id") == F.col("_mid"), "left").select(
        "event_date", "device_id", "event_type", "device_name", "readings", "metric_count",
        "metric_sum", "metric_min", "metric_max", "metric_avg")


def build_curated_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the curated mart from Core and writes it partitioned by event date."""
    from strata.session import new_run_dir
    from strata.sources.tables import Warehouse

    wh = Warehouse(spark, new_run_dir(spark, "curated"))
    mart = curated_daily(_core(spark, folder), read_table(spark, folder, "device_master"))
    wh.curated_write(mart)
    return wh.curated().select(
        "event_date", "device_id", "event_type", "device_name", "readings", "metric_count",
        "metric_sum", "metric_min", "metric_max", "metric_avg")


def metric_daily_stats_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per event date and event type: readings, devices and metric statistics as doubles."""
    core = _core(spark, folder)
    m = F.col("metric_value").cast("double")
    # Sum as an exact decimal, then divide, so the mean does not depend on row order.
    return core.groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("device_id").alias("devices"),
        F.count("metric_value").alias("metric_count"),
        _mean("metric_value").alias("metric_avg"),
        F.min(m).alias("metric_min"),
        F.max(m).alias("metric_max"),
        F.stddev_samp(m).alias("metric_stddev"),
    )


def _hour_of(c: str):
    """A zone-less timestamp truncated to its hour, without the session time zone."""
    ts = F.col(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_metric_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, event type and hour: readings and the mean metric."""
    core = _core(spark, folder)
    return core.groupBy(
        "device_id", "event_type", _hour_of("event_timestamp").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("metric_value").alias("metric_count"),
        _mean("metric_value").alias("metric_avg"),
    )


def device_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and event date: readings, event types seen, first and last reading, NULL metrics.

    The distinct event-type count is taken from a pre-aggregate per
    (device, date, type), so a device with a tenth of all rows is reduced
    map-side before it reaches one reducer.
    """
    core = _core(spark, folder)
    per_type = core.groupBy("device_id", "event_date", "event_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_timestamp").alias("lo"),
        F.max("event_timestamp").alias("hi"),
        F.count_if(F.col("metric_value").isNull()).alias("nulls"),
    )
    return per_type.groupBy("device_id", "event_date").agg(
        F.sum("n").cast("bigint").alias("readings"),
        F.count(F.lit(1)).alias("event_types"),
        F.min("lo").alias("first_reading"),
        F.max("hi").alias("last_reading"),
        F.sum("nulls").cast("bigint").alias("null_metrics"),
    )


def device_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Every master device with its latest Core reading and load date (NULL, NULL, 0 if never seen)."""
    core = _core(spark, folder).groupBy("device_id").agg(
        F.max("event_timestamp").alias("last_reading"),
        F.max("logical_date").alias("last_load"),
        F.count(F.lit(1)).alias("readings"),
    )
    master = read_table(spark, folder, "device_master").select("device_id", "device_name", "status")
    return master.join(core, "device_id", "left").select(
        "device_id", "device_name", "status", "last_reading", "last_load",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"))


def silent_devices(
    spark: SparkSession, folder: str, as_of: str = "2026-06-01 00:00:00", window_days: int = 7
) -> DataFrame:
    """Active master devices without a Core reading in the window before as_of."""
    as_of_ts = ntz_literal(as_of)
    start = ntz_literal(dt.datetime.fromisoformat(as_of) - dt.timedelta(days=window_days))
    ts = F.col("event_timestamp")
    per = _core(spark, folder).where(ts < as_of_ts).groupBy("device_id").agg(
        F.max(ts).alias("last_reading"),
        F.count_if(ts >= start).alias("recent"),
    )
    active = read_table(spark, folder, "device_master").where(F.col("status") == "ACTIVE").select(
        "device_id", "device_name")
    return active.join(per, "device_id", "left").where(F.coalesce(F.col("recent"), F.lit(0)) == 0).select(
        "device_id", "device_name", "last_reading")


def approx_metric_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile per event date and event type.

    percentile_approx returns actual values of the group with a rank error of
    at most count / accuracy, so accuracy 10000 keeps it well inside 1%.
    """
    core = _core(spark, folder).where(F.col("metric_value").isNotNull())
    q = F.percentile_approx(F.col("metric_value").cast("double"), [0.5, 0.95], accuracy)
    return core.groupBy("event_date", "event_type").agg(q.alias("_q")).select(
        "event_date", "event_type", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def freshness_check(df: DataFrame, ts_col: str, layer: str, as_of: Column, max_lag_minutes: int) -> DataFrame:
    """The newest value of a time column, its lag behind as_of in whole minutes, and a stale flag.
    An empty table is stale."""
    newest = df.agg(F.max(ts_col).alias("newest"))
    diff_us = F.timestamp_diff("MICROSECOND", F.col("newest"), as_of)
    whole = F.lit(60_000_000)
    minutes = F.when(diff_us >= 0, F.floor(diff_us / whole)).otherwise(F.ceil(diff_us / whole)).cast("bigint")
    return newest.select(
        F.lit(layer).alias("layer"),
        F.col("newest").cast("timestamp_ntz").alias("newest"),
        minutes.alias("lag_minutes"),
        (F.col("newest").isNull() | (diff_us > F.lit(max_lag_minutes * 60_000_000))).alias("stale"),
    )


def freshness_report(
    spark: SparkSession, folder: str, as_of: str = "2026-07-01 06:00:00", max_lag_hours: int = 26
) -> DataFrame:
    """Newest data in Staging (ingestion_ts) and Core (updated_at), lag and staleness."""
    at = ntz_literal(as_of)
    staged = freshness_check(read_table(spark, folder, "telemetry_raw"), "ingestion_ts", "staging", at, max_lag_hours * 60)
    core = freshness_check(_core(spark, folder), "updated_at", "core", at, max_lag_hours * 60)
    return staged.unionByName(core)
