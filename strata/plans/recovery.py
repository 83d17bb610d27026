"""After the load: readings of devices that became known later, and whether loaded dates are complete."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import BASE_STAGING_COLUMNS, DEFAULT, LoadConfig
from strata.functions.audit import audit_timestamp, run_instant
from strata.operators import core as core_ops
from strata.operators import quality as q
from strata.plans.pipeline import backfill, backfill_core, merge_winners, reject_rows, write_rejects
from strata.session import new_run_dir
from strata.sources.tables import Warehouse, read_table

TASK_LOADS_CORE = "upsert_core"


def newly_known(master: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Ids that the refreshed master has and the earlier one had not, as `_known_id`."""
    return q.known_devices(refreshed).join(q.known_devices(master), "_known_id", "left_anti")


def replay_recovered(wh: Warehouse, master: DataFrame, refreshed: DataFrame, start, end,
                     now: dt.datetime | str | None = None, cfg: LoadConfig = DEFAULT) -> DataFrame:
    """Loads staged readings of [start, end] that were rejected only because their device was unknown.

    Only rows of newly known devices are read through the rules again. That is enough, because a
    row is suppressed only by rejected rows with its own device id, and because the gate counts blank
    fields, which no master changes. Dates over the gate's limit stay out. The devices' reject
    records are replaced by those that still hold. Returns the Core rows written, with `replaced`
    where Core held their key before.
    """
    instant = run_instant(now)
    in_range = wh.staging().select(*BASE_STAGING_COLUMNS).where(F.col("logical_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    new = newly_known(master, refreshed).checkpoint()
    theirs = in_range.join(new, F.col(cfg.device_column) == F.col("_known_id"), "left_semi")
    typed = core_ops.typed_rows(theirs, refreshed, cfg).checkpoint()
    days = [r["logical_date"] for r in typed.select("logical_date").distinct().collect()]

    on_days = F.col("logical_date").isin([F.lit(d) for d in days])
    others = wh.rejects().where(on_days).join(new, F.col(cfg.device_column) == F.col("_known_id"), "left_anti")
    records = others.unionByName(reject_rows(typed, audit_timestamp(instant), cfg)).checkpoint()
    write_rejects(wh, records, days, {r["logical_date"] for r in records.select("logical_date").distinct().collect()})

    blank = in_range.where(on_days).groupBy("logical_date").agg(F.count_if(q.critical_null(cfg)).alias("null_rows"), F.count(F.lit(1)).alias("rows"))
    passed = blank.where(q.gate_passed(q.null_ratio(F.col("null_rows"), F.col("rows")), cfg.max_null_ratio)).select("logical_date")
    valid = typed.where(F.col("is_loadable") & ~F.col("is_invalid")).join(passed, "logical_date", "left_semi")
    winners = core_ops.core_projection(core_ops.dedup_latest(valid, cfg), audit_timestamp(instant)).checkpoint()
    touched = [r["d"] for r in winners.select(F.to_date("event_timestamp").alias("d")).distinct().collect()]
    held = wh.core_partitions(touched).select(*cfg.core_key, F.lit(True).alias("replaced"))
    written = winners.join(held, list(cfg.core_key), "left").withColumn("replaced", F.coalesce("replaced", F.lit(False))).checkpoint()
    merge_winners(wh, winners, cfg)
    return written.drop("updated_at")


def replay_recovered_orphans(spark: SparkSession, folder: str, start: str = "2026-06-01", end: str = "2026-06-30",
                             now: str | dt.datetime | None = None) -> DataFrame:
    """Backfills the range, refreshes the master from its feed and loads what the refresh recovers."""
    wh = Warehouse(spark, new_run_dir(spark, "replay"))
    wh.core_from(read_table(spark, folder, "core_telemetry"))
    master = read_table(spark, folder, "device_master")
    backfill(wh, read_table(spark, folder, "telemetry_raw"), master, start, end, now)
    wh.master_write(core_ops.master_refresh(master, read_table(spark, folder, "device_feed"), audit_timestamp(now)))
    return replay_recovered(wh, master, wh.master(), start, end, now).select(
        "device_id", "event_timestamp", "event_type", "event_date", "metric_value", "logical_date", "replaced")


def load_completeness(task_runs: DataFrame, core: DataFrame, staged: DataFrame, master: DataFrame,
                      cfg: LoadConfig = DEFAULT, valid: DataFrame | None = None) -> DataFrame:
    """Per logical date in the task history: whether it was reported as loaded, and whether Core has its readings.

    A key counts as there when Core has it under any logical date, since a later delivery may have
    taken it over. `core` is read once. `valid` gives the valid loadable rows of `staged` where the
    caller has them already.
    """
    dates = task_runs.groupBy("logical_date").agg(
        F.bool_or((F.col("task_id") == TASK_LOADS_CORE) & F.col("state").eqNullSafe("success")).alias("succeeded"))
    loadable = core_ops.valid_loadable_rows(staged, master, cfg) if valid is None else valid
    expected = loadable.select("logical_date", "device_id", F.col("ts_typed").alias("event_timestamp"), "event_type").distinct()
    both = core.select("logical_date", *cfg.core_key, F.lit(True).alias("_held")).unionByName(expected.withColumn("_held", F.lit(False)))
    keys = both.withColumn("_in_core", F.max("_held").over(Window.partitionBy(*cfg.core_key))).groupBy("logical_date").agg(
        F.count_if("_held").alias("core_rows"), F.count_if(~F.col("_held")).alias("expected_keys"),
        F.count_if(~F.col("_in_core")).alias("missing_keys"))
    counts = ("core_rows", "expected_keys", "missing_keys")
    found = dates.join(keys, "logical_date", "left").na.fill(0, list(counts))
    finding = (
        F.when(~F.col("succeeded"), F.lit("NOT_SUCCEEDED"))
        .when(F.col("core_rows") == 0, F.lit("NO_DATA"))
        .when(F.col("missing_keys") > 0, F.lit("INCOMPLETE"))
        .otherwise(F.lit("COMPLETE")))
    return found.select("logical_date", "succeeded", *counts, finding.alias("finding"))


def verify_load_completeness(spark: SparkSession, folder: str, start: str = "2026-06-01", end: str = "2026-06-30") -> DataFrame:
    """Checks every date that the scheduler reports as loaded against Core after the backfill."""
    staged, master = read_table(spark, folder, "telemetry_raw"), read_table(spark, folder, "device_master")
    # Core after the backfill and the expected keys come from the same rows: classify them once.
    valid = core_ops.valid_loadable_rows(staged, master).select(
        *BASE_STAGING_COLUMNS, *core_ops.TYPED.values()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        core = backfill_core(read_table(spark, folder, "core_telemetry"), staged, master, start, end, audit_timestamp(None), valid=valid)
        return load_completeness(read_table(spark, folder, "task_runs"), core, staged, master, valid=valid).checkpoint()
    finally:
        valid.unpersist()
