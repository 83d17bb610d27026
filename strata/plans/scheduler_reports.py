"""Checks over the scheduler's task history: retries, durations, timeouts and the reporting SLA.

The history holds one row per task try. The daily load has a 45-minute task
timeout and must finish by 06:00 on the morning after its logical date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

TASK_TIMEOUT_SECONDS = 45 * 60


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "task_runs")


def _seconds(start: str, end: str):
    """Microseconds from start to end, on the zone-less values (no session time zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def task_retry_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and task: tries, the state of the last try, first queue and last end time."""
    runs = _runs(spark, folder)
    return runs.groupBy("run_id", "task_id").agg(
        F.min("logical_date").alias("logical_date"),
        F.min("run_type").alias("run_type"),
        F.count(F.lit(1)).alias("tries"),
        F.max(F.struct("try_number", "state")).getField("state").alias("final_state"),
        F.min("queued_at").alias("first_queued"),
        F.max("ended_at").alias("last_ended"),
    )


def task_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per task: tries with a duration, mean, min and max seconds, and tries at or over the timeout."""
    runs = _runs(spark, folder).where(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    secs = (_seconds("started_at", "ended_at") / F.lit(1_000_000.0))
    return runs.withColumn("_s", secs).groupBy("task_id").agg(
        F.count(F.lit(1)).alias("tries"),
        F.avg("_s").alias("avg_seconds"),
        F.min("_s").alias("min_seconds"),
        F.max("_s").alias("max_seconds"),
        F.count_if(F.col("_s") >= TASK_TIMEOUT_SECONDS).alias("over_timeout"),
    )


def timeout_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Tries that ran for the whole timeout, with the state of the retry that followed."""
    runs = _runs(spark, folder)
    secs = _seconds("started_at", "ended_at")
    breaches = runs.where(
        F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
        & (secs >= F.lit(TASK_TIMEOUT_SECONDS * 1_000_000))
    ).withColumn("seconds", F.floor(secs / F.lit(1_000_000)).cast("bigint"))
    nxt = runs.select(
        F.col("run_id").alias("_r"), F.col("task_id").alias("_t"),
        (F.col("try_number") - 1).alias("_prev"), F.col("state").alias("next_state"))
    cond = (F.col("run_id") == F.col("_r")) & (F.col("task_id") == F.col("_t")) & (F.col("try_number") == F.col("_prev"))
    return breaches.join(nxt, cond, "left").select(
        "try_id", "run_id", "task_id", "logical_date", "try_number", "state", "seconds", "next_state")


def sla_report(run_log: DataFrame, spark: SparkSession, start: str, end: str,
               deadline_hour: int = 6) -> DataFrame:
    """Days in [start, end] whose load did not finish successfully by the deadline, or never did.

    `run_log` has (logical_date, finished_at) rows of successful loads.
    """
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(dt.date.fromisoformat(start)), F.lit(dt.date.fromisoformat(end)))).alias("logical_date"))
    done = run_log.groupBy("logical_date").agg(F.min("finished_at").alias("finished_at"))
    deadline = F.make_timestamp_ntz(
        F.year(F.date_add("logical_date", 1)), F.month(F.date_add("logical_date", 1)),
        F.dayofmonth(F.date_add("logical_date", 1)), F.lit(deadline_hour), F.lit(0), F.lit(0))
    out = days.join(done, "logical_date", "left").withColumn("deadline", deadline)
    late_us = F.timestamp_diff("MICROSECOND", F.col("deadline"), F.col("finished_at"))
    return out.where(F.col("finished_at").isNull() | (F.col("finished_at") > F.col("deadline"))).select(
        "logical_date", "deadline", "finished_at",
        F.floor(late_us / F.lit(60_000_000)).cast("bigint").alias("minutes_late"),
        F.when(F.col("finished_at").isNull(), F.lit("MISSED")).otherwise(F.lit("LATE")).alias("status"),
    )


def sla_miss_report(spark: SparkSession, folder: str, start: str = "2026-06-01", end: str = "2026-06-30") -> DataFrame:
    """Logical dates whose upsert did not succeed by 06:00 the next morning, from the task history."""
    done = _runs(spark, folder).where((F.col("task_id") == "upsert_core") & (F.col("state") == "success")).select(
        "logical_date", F.col("ended_at").alias("finished_at")).where(F.col("finished_at").isNotNull())
    return sla_report(done, spark, start, end)
